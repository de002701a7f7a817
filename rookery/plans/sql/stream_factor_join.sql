SELECT username, local_day, n_games, wins, sleep_hours FROM ({{player_days}}) WHERE n_games > 0
