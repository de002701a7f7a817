WITH latest AS (
    SELECT *
    FROM ({{normalize_games}})
    WHERE time_class IN ('rapid', 'blitz')
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY username, game_id)
)
SELECT username, end_datetime[1:10]::DATE AS utc_day, {{tallies}} FROM latest GROUP BY ALL
