SELECT username, lower(opponent) AS opponent, {{tallies}},
       max(end_time) AS last_end_time, last(result ORDER BY end_time, game_id) AS last_result
FROM ({{unique_games}})
WHERE opponent <> ''
GROUP BY username, lower(opponent)
