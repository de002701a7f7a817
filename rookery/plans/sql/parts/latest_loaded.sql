-- The last fetched version of each game in `loaded`.
SELECT {{game_columns}}
FROM loaded
QUALIFY row_number() OVER (
    PARTITION BY username, game_id ORDER BY fetched_at DESC, archive_id DESC, game_index DESC
) = 1
