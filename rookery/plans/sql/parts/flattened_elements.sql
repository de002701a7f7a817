-- The valid rows of `elements` with the 20 stored columns.
SELECT * REPLACE (
           coalesce(time_class, '') AS time_class, coalesce(time_control, '') AS time_control,
           coalesce(pgn, '') AS pgn, coalesce(fen, '') AS fen
       ),
       string_split(rtrim(coalesce(url, ''), '/'), '/')[-1] AS game_id,
       coalesce(if(color = 'white', black_username, white_username), '') AS opponent,
       coalesce(TRY_CAST(trunc(TRY_CAST(game -> color ->> 'rating' AS DOUBLE)) AS INTEGER), 0) AS my_rating,
       coalesce(TRY_CAST(trunc(TRY_CAST(game -> other ->> 'rating' AS DOUBLE)) AS INTEGER), 0) AS opponent_rating,
       coalesce(if(color = 'white', white_result, black_result), '') AS result_detail,
       CASE WHEN result_detail = 'win' THEN 'win'
            WHEN result_detail IN (
                'agreed', 'repetition', 'stalemate', 'insufficient', '50move', 'timevsinsufficient', 'draw'
            ) THEN 'draw'
            ELSE 'loss'
       END AS result,
       strftime(ended, '%Y-%m-%dT%H:%M:%S+00:00') AS end_datetime,
       hour(ended)::TINYINT AS hour_of_day,
       (isodow(ended) - 1)::TINYINT AS day_of_week,
       nullif(regexp_extract(eco, '/openings/([A-E]\p{Nd}+)', 1), '') AS eco_code,
       len(list_filter(
           regexp_extract_all(regexp_replace(coalesce(pgn, ''), '(?s)\[.*?\][\s\p{Z}]*', '', 'g'), '[\pL\pN_]+\.'),
           lambda word: regexp_full_match(word, '\p{Nd}+\.')
       ))::INTEGER AS num_moves,
       TRY_CAST(json_extract(game, '$.accuracies.' || color)::VARCHAR AS DOUBLE)::FLOAT AS my_accuracy,
       TRY_CAST(json_extract(game, '$.accuracies.' || other)::VARCHAR AS DOUBLE)::FLOAT AS opponent_accuracy
FROM (
    SELECT *,
           if(lower(coalesce(white_username, '')) = lower(username), 'white', 'black') AS color,
           if(color = 'white', 'black', 'white') AS other,
           make_timestamp(end_time * 1000000) AS ended
    FROM ({{typed_elements}})
    WHERE has_sides AND end_time IS NOT NULL
)
