SELECT username, game_id, end_time, min(end_time) OVER losses AS streak_start
FROM ({{games_in_streaks}})
WHERE result = 'loss'
WINDOW losses AS (PARTITION BY username, streak ORDER BY place)
QUALIFY row_number() OVER losses = 3
