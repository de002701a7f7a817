SELECT username, game_id, day_of_week, strftime(end_datetime[1:10]::DATE, '%a') AS day_name FROM games
