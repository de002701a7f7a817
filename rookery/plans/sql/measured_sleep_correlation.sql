WITH nights AS (
    SELECT username, local_day,
           unnest(['sleep_hours', 'longest_hours', 'n_periods']) AS factor,
           unnest([sleep_hours, longest_hours, n_periods]) AS x
    FROM ({{nightly_sleep}})
), pairs AS (
    SELECT * FROM (SELECT DISTINCT * FROM ({{local_rows}})) JOIN nights USING (username, local_day)
)
SELECT factor, {{win_correlation}}
FROM (SELECT unnest(['sleep_hours', 'longest_hours', 'n_periods']) AS factor) LEFT JOIN pairs USING (factor)
GROUP BY ALL
