WITH pairs AS (SELECT * FROM ({{local_rows}}) JOIN ({{day_values}}) USING (username, local_day))
SELECT factor, {{win_correlation}}
FROM ({{factor_names}}) LEFT JOIN pairs USING (factor)
GROUP BY ALL
