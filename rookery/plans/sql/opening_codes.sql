SELECT payload_id, username, eco_code FROM ({{normalize_games}})
