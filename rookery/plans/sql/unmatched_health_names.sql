WITH mentions AS (
    SELECT 'daily_factors' AS source, username, count(*) AS n_rows FROM daily_factors GROUP BY ALL
    UNION ALL
    SELECT 'sleep_logs', username, count(*) FROM sleep_logs GROUP BY ALL
    UNION ALL
    SELECT 'heart_readings', username, count(*) FROM heart_readings GROUP BY ALL
)
SELECT *,
       (SELECT min(player.username)
        FROM tracked_players AS player
        WHERE lower(trim(player.username, ' ')) = lower(trim(mentions.username, ' '))
        HAVING count(*) = 1) AS likely_player
FROM mentions ANTI JOIN tracked_players USING (username)
