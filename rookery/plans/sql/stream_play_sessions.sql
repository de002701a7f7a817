SELECT username, first_end_time, last_end_time, n_games, wins FROM ({{play_sessions}})
