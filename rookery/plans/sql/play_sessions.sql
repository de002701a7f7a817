SELECT username, session_number, min(end_time) AS first_end_time, max(end_time) AS last_end_time, {{tallies}},
       last(result ORDER BY end_time, game_id) AS last_result
FROM ({{games_in_sittings}})
GROUP BY ALL
