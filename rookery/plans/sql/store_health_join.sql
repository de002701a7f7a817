-- The inner WITH puts the updated store in the place of the table games.
WITH updated AS MATERIALIZED ({{incremental_ingest}})
SELECT * FROM (
    WITH games AS (SELECT * FROM updated)
    SELECT joined.*, nights.sleep_hours AS measured_sleep_hours, hours_awake, avg_bpm
    FROM ({{join_factors}}) AS joined
    LEFT JOIN ({{nightly_sleep}}) AS nights USING (username, local_day)
    JOIN ({{last_sleep_before_game}}) USING (username, game_id)
    JOIN ({{heart_rate_in_games}}) USING (username, game_id)
)
