SELECT * EXCLUDE (pgn) FROM games ORDER BY end_time, game_id, username LIMIT 5
