WITH dated AS (
    SELECT *, timezone(coalesce(time_zone, 'UTC'), to_timestamp(end_time))::DATE AS local_day
    FROM ({{incremental_ingest}}) LEFT JOIN ({{zones}}) USING (username)
)
SELECT time_class, factor, {{win_correlation}}
FROM (SELECT *, unnest((SELECT list(factor) FROM ({{factor_names}}))) AS factor FROM dated)
LEFT JOIN ({{day_values}}) USING (username, local_day, factor)
GROUP BY ALL
