WITH kept AS (
    SELECT archive_id, count(*) AS n_kept FROM ({{archive_games}}) WHERE time_class IN ('rapid', 'blitz') GROUP BY ALL
)
SELECT username, year, month,
       CASE WHEN count(archive_id) = 0 THEN 'missing'
            WHEN count(document) > 0 THEN 'loaded'
            WHEN last(http_status ORDER BY fetched_at, archive_id) = 200 THEN 'unreadable'
            ELSE 'http_error'
       END AS status,
       count(archive_id) AS n_responses,
       last(coalesce(n_kept, 0) ORDER BY fetched_at, archive_id) FILTER (document IS NOT NULL) AS n_games
FROM ({{pending_months}})
LEFT JOIN ({{archive_bodies}}) USING (username, year, month)
LEFT JOIN kept USING (archive_id)
GROUP BY ALL
