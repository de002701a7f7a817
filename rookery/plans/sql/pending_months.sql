SELECT username, year, month, if(fetched_at IS NULL, 'unlogged', 'current') AS reason
FROM ({{archive_months}}) LEFT JOIN fetch_log USING (username, year, month)
WHERE fetched_at IS NULL OR (year = 2025 AND month = 3)
