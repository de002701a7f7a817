SELECT payload_id, username, num_moves FROM ({{normalize_games}})
