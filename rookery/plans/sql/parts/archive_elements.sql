-- One row per element of a good response's games array.
SELECT * EXCLUDE (document, items),
       (generate_subscripts(items, 1) - 1)::INTEGER AS game_index,
       unnest(items) AS game
FROM (SELECT *, json_extract(document, '$.games[*]') AS items FROM ({{archive_bodies}}))
