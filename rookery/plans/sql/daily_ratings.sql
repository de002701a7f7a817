WITH played AS (
    SELECT username, time_class, end_datetime[1:10]::DATE AS utc_day, count(*) AS n,
           last(my_rating ORDER BY end_time, game_id) AS closing, min(my_rating) AS low, max(my_rating) AS high
    FROM ({{unique_games}})
    WHERE my_rating > 0 AND end_time > 0
    GROUP BY ALL
), calendar AS (
    SELECT username, time_class, unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY))::DATE AS utc_day
    FROM played
    GROUP BY username, time_class
)
SELECT username, time_class, utc_day, coalesce(n, 0) AS n_games,
       last_value(closing IGNORE NULLS) OVER (PARTITION BY username, time_class ORDER BY utc_day) AS rating,
       low AS low_rating, high AS high_rating
FROM calendar LEFT JOIN played USING (username, time_class, utc_day)
