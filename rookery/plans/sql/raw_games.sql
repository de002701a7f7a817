WITH elements AS ({{archive_elements}})
SELECT archive_id, game_index, username, year, month, fetched_at, url, time_class, end_time, eco, pgn,
       white_username, white_result, black_username, black_result
FROM ({{typed_elements}})
