SELECT *
FROM games
WHERE username = (SELECT username FROM games GROUP BY ALL ORDER BY count(*) DESC, username LIMIT 1)
ORDER BY end_time, game_id
