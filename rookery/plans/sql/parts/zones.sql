-- The players whose zone is an IANA name. DuckDB also knows old abbreviations, which are not.
SELECT username, time_zone
FROM tracked_players
WHERE time_zone IN (SELECT name FROM pg_timezone_names())
  AND time_zone NOT LIKE 'SystemV/%'
  AND (length(time_zone) <> 3 OR time_zone IN ('CET', 'EET', 'EST', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'WET'))
