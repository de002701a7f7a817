SELECT username, time_class, game_id, end_time, my_rating, max(my_rating) OVER series AS peak_rating
FROM incoming_games
WHERE my_rating > 0
WINDOW series AS (PARTITION BY username, time_class)
QUALIFY row_number() OVER (series ORDER BY end_time DESC, arrival_id DESC) = 1
