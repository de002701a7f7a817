SELECT time_class, color, TRY_CAST(floor((my_rating - opponent_rating) / 100) * 100 AS INTEGER) AS gap_band,
       {{tallies}}, wins / n_games AS win_rate,
       avg(my_accuracy) FILTER (opponent_accuracy IS NOT NULL) AS avg_my_accuracy,
       avg(opponent_accuracy) FILTER (my_accuracy IS NOT NULL) AS avg_opponent_accuracy
FROM ({{unique_games}})
WHERE my_rating > 0 AND opponent_rating > 0
GROUP BY time_class, color, gap_band
