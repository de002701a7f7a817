WITH wanted AS (
    SELECT username, list_intersect(time_classes, ['rapid', 'blitz', 'bullet', 'daily']) AS classes
    FROM tracked_players
), loaded AS (
    SELECT *
    FROM ({{archive_games}})
    SEMI JOIN ({{archive_months}}) USING (username, year, month)
    LEFT JOIN wanted USING (username)
    WHERE list_contains(if(len(classes) > 0, classes, ['rapid', 'blitz']), time_class)
), states AS (
    SELECT username, time_class, false AS is_after FROM ({{unique_games}})
    UNION ALL
    SELECT username, time_class, true FROM ({{merged_store}})
)
SELECT username, time_class, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
FROM states
GROUP BY ALL
