SELECT * EXCLUDE (pgn)
FROM games
WHERE time_class = 'rapid' AND color = 'white' AND result = 'win'
ORDER BY end_time, game_id, username
