WITH cut_short AS (
    SELECT username, year, month, fetched_at AS logged_at
    FROM fetch_log
    WHERE (year, month) < (2025, 3) AND fetched_at < epoch(make_date(year, month, 1) + INTERVAL 1 MONTH)
), recovered AS (
    SELECT username, year, month, count(DISTINCT game_id) AS n
    FROM ({{archive_games}})
    JOIN cut_short USING (username, year, month)
    ANTI JOIN games USING (username, game_id)
    WHERE fetched_at > logged_at AND time_class IN ('rapid', 'blitz')
    GROUP BY ALL
)
SELECT username, year, month,
       coalesce(fetched_at > logged_at, false) AS reloaded,
       greatest(fetched_at, logged_at) AS fetched_at,
       coalesce(n, 0) AS n_recovered
FROM cut_short
LEFT JOIN ({{good_fetches}}) USING (username, year, month)
LEFT JOIN recovered USING (username, year, month)
