SELECT username, game_id, time_class, end_time, my_rating,
       row_number() OVER series AS game_number,
       my_rating - lag(my_rating) OVER series AS rating_change,
       avg(my_rating) OVER (series ROWS 19 PRECEDING) AS avg_rating_20,
       avg((result = 'win')::INTEGER) OVER (series ROWS 19 PRECEDING) AS win_rate_20
FROM ({{unique_games}})
WHERE my_rating > 0
WINDOW series AS (PARTITION BY username, time_class ORDER BY end_time, game_id)
