SELECT end_datetime[1:7] AS end_month, time_class,
       sum(copies)::BIGINT AS n_rows,
       count(*) AS n_games,
       count(*) FILTER (game_id = '') AS no_id,
       count(*) FILTER (my_rating = 0 OR opponent_rating = 0) AS no_rating,
       count(*) FILTER (eco_code IS NULL) AS no_opening,
       count(*) FILTER (my_accuracy IS NULL) AS no_accuracy,
       count(*) FILTER (coalesce(result_detail, '') = '') AS no_result_code,
       count(*) FILTER (coalesce(pgn, '') = '') AS no_text
FROM (SELECT *, count(*) AS copies FROM games GROUP BY ALL)
GROUP BY ALL
