-- The time of each month's latest good response.
SELECT username, year, month, max(fetched_at) AS fetched_at
FROM ({{archive_bodies}})
WHERE document IS NOT NULL
GROUP BY ALL
