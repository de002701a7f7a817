WITH fetches AS ({{good_fetches}})
SELECT * FROM fetches
UNION ALL
SELECT * FROM fetch_log ANTI JOIN fetches USING (username, year, month)
