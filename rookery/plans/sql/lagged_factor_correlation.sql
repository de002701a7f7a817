WITH pairs AS (
    SELECT factor, (played.local_day - entry.local_day)::INTEGER AS lag_days, x, result
    FROM (SELECT DISTINCT * FROM ({{local_rows}})) AS played
    JOIN ({{day_values}}) AS entry
      ON played.username = entry.username AND played.local_day - entry.local_day BETWEEN 0 AND 7
)
SELECT factor, lag_days, {{win_correlation}}
FROM (SELECT factor, unnest(range(8))::INTEGER AS lag_days FROM ({{factor_names}}))
LEFT JOIN pairs USING (factor, lag_days)
GROUP BY ALL
