SELECT username, game_id, coalesce(eco_code, tagged) AS eco_code,
       CASE WHEN eco_code IS NOT NULL THEN 'stored' WHEN tagged IS NOT NULL THEN 'pgn' ELSE 'none' END AS origin
FROM (SELECT *, nullif(regexp_extract(pgn, '\[ECO "([A-E]\d+)"\]', 1), '') AS tagged FROM ({{unique_games}}))
