SELECT time_class, result, detail AS result_detail, count(*) AS n_games,
       count(*) / sum(count(*)) OVER (PARTITION BY time_class) AS share,
       avg(num_moves) AS avg_moves, avg(my_accuracy) AS avg_my_accuracy
FROM (SELECT *, coalesce(result_detail, '') AS detail FROM ({{unique_games}}))
GROUP BY time_class, result, detail
