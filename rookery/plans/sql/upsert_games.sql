SELECT {{game_columns}}
FROM (SELECT * FROM incoming_games UNION ALL BY NAME SELECT * FROM games)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY arrival_id DESC NULLS LAST, username DESC) = 1
