SELECT payload_id, username, result, result_detail FROM ({{normalize_games}})
