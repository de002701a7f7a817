SELECT username, factor, n_pairs, pearson_r AS r_win, n_reviewed, r_accuracy
FROM (
    SELECT username, factor, {{win_correlation}},
           count(my_accuracy) AS n_reviewed,
           CASE WHEN count(DISTINCT my_accuracy) > 1 AND count(DISTINCT x) FILTER (my_accuracy IS NOT NULL) > 1
                THEN corr(x, my_accuracy)
           END AS r_accuracy
    FROM (SELECT DISTINCT * FROM ({{local_rows}})) JOIN ({{day_values}}) USING (username, local_day)
    GROUP BY ALL
)
