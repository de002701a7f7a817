WITH store AS (SELECT * FROM games),
mentions AS (
    SELECT *, 'listed' AS origin FROM ({{archive_months}})
    UNION ALL BY NAME
    SELECT *, 'logged' AS origin FROM fetch_log
    UNION ALL BY NAME
    SELECT *, 'stored' AS origin FROM ({{stored_months}})
)
SELECT username, year, month, bool_or(origin = 'listed') AS listed, bool_or(origin = 'logged') AS logged,
       coalesce(max(n_games), 0) AS n_games
FROM mentions
GROUP BY ALL
