SELECT * EXCLUDE (pgn)
FROM games
WHERE end_datetime[1:10]::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY end_time, game_id, username
