WITH store AS ({{incremental_ingest}}),
openings AS (SELECT eco_code, {{tallies}} FROM store WHERE eco_code IS NOT NULL GROUP BY ALL),
sections AS (
    SELECT 'total' AS section, 'all' AS label, {{tallies}} FROM store HAVING n_games > 0
    UNION ALL
    SELECT 'class', time_class, {{tallies}} FROM store GROUP BY ALL
    UNION ALL
    SELECT 'hour', hour_of_day::VARCHAR, {{tallies}} FROM store GROUP BY ALL
    UNION ALL
    SELECT 'day', strftime(end_datetime[1:10]::DATE, '%a'), {{tallies}} FROM store GROUP BY ALL
    UNION ALL
    (SELECT 'most_played', * FROM openings WHERE n_games >= 5 ORDER BY n_games DESC, eco_code LIMIT 10)
    UNION ALL
    (SELECT 'best', * FROM openings WHERE n_games >= 10 ORDER BY wins / n_games DESC, n_games DESC, eco_code LIMIT 5)
    UNION ALL
    (SELECT 'worst', * FROM openings WHERE n_games >= 10 ORDER BY wins / n_games, n_games DESC, eco_code LIMIT 5)
)
SELECT *, wins / n_games AS win_rate FROM sections
