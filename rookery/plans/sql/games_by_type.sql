SELECT time_class, count(*) AS n_games FROM games GROUP BY ALL ORDER BY n_games DESC, time_class
