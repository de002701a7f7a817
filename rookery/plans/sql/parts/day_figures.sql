-- The last upload for each player and day.
SELECT * EXCLUDE (entry_id)
FROM daily_factors
WHERE local_day IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY username, local_day)
