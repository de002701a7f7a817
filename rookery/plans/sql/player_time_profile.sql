SELECT username, coalesce(d, -1)::INTEGER AS day_of_week, coalesce(h, -1)::INTEGER AS hour_of_day,
       {{tallies}}, wins / n_games AS win_rate
FROM (SELECT username, day_of_week AS d, hour_of_day AS h, result FROM games)
GROUP BY username, CUBE (d, h)
