WITH falls AS (
    SELECT *, max(my_rating) OVER (PARTITION BY username, time_class ORDER BY end_time, game_id) - my_rating AS fall
    FROM ({{unique_games}})
    WHERE my_rating > 0
), standings AS (
    SELECT username, time_class, max(my_rating) AS peak_rating,
           first(end_time ORDER BY my_rating DESC, end_time) AS peak_time,
           last(my_rating ORDER BY end_time, game_id) AS latest_rating,
           max(fall) AS deepest_slump
    FROM falls
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY time_class ORDER BY latest_rating DESC) AS class_rank FROM standings
