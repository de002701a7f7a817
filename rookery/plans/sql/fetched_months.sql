SELECT username, count(*) AS n_months, list(year * 100 + month ORDER BY year, month) AS months
FROM fetch_log
GROUP BY ALL
