SELECT if(sleep_hours BETWEEN 0 AND 24, floor(sleep_hours), -1)::INTEGER AS sleep_band, {{tallies}},
       wins / n_games AS win_rate, avg(my_accuracy) AS avg_my_accuracy
FROM (SELECT DISTINCT * FROM ({{local_rows}})) LEFT JOIN ({{day_figures}}) USING (username, local_day)
GROUP BY sleep_band
