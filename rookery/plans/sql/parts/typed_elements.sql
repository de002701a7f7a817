-- The rows of `elements` with the fields of their `game`; a field of another JSON type is null.
SELECT *,
       if(json_type(game, '$.url') = 'VARCHAR', game ->> '$.url', NULL) AS url,
       if(json_type(game, '$.pgn') = 'VARCHAR', game ->> '$.pgn', NULL) AS pgn,
       if(json_type(game, '$.fen') = 'VARCHAR', game ->> '$.fen', NULL) AS fen,
       if(json_type(game, '$.eco') = 'VARCHAR', game ->> '$.eco', NULL) AS eco,
       if(json_type(game, '$.time_class') = 'VARCHAR', game ->> '$.time_class', NULL) AS time_class,
       if(json_type(game, '$.time_control') = 'VARCHAR', game ->> '$.time_control', NULL) AS time_control,
       if(json_type(game, '$.end_time') LIKE '%BIGINT', TRY_CAST(game ->> '$.end_time' AS BIGINT), NULL) AS end_time,
       if(json_type(game, '$.white.username') = 'VARCHAR', game ->> '$.white.username', NULL) AS white_username,
       if(json_type(game, '$.black.username') = 'VARCHAR', game ->> '$.black.username', NULL) AS black_username,
       if(json_type(game, '$.white.result') = 'VARCHAR', game ->> '$.white.result', NULL) AS white_result,
       if(json_type(game, '$.black.result') = 'VARCHAR', game ->> '$.black.result', NULL) AS black_result,
       coalesce(len(json_keys(game, '$.white')) > 0 AND len(json_keys(game, '$.black')) > 0, false) AS has_sides
FROM elements
