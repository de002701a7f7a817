SELECT local_hour::TINYINT AS hour_of_day, {{tallies}}, wins / n_games AS win_rate
FROM ({{local_rows}})
GROUP BY local_hour
ORDER BY local_hour
