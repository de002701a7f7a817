SELECT payload_id, username, game_id FROM ({{normalize_games}})
