-- Each game once, with the number of its sitting.
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY end_time, game_id) AS session_number
FROM (
    SELECT *, coalesce(end_time - lag(end_time) OVER history > 3600, true) AS opens
    FROM ({{unique_games}})
    WINDOW history AS (PARTITION BY username ORDER BY end_time, game_id)
)
