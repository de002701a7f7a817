SELECT payload_id, username, end_time, end_datetime, hour_of_day, day_of_week FROM ({{normalize_games}})
