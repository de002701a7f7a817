WITH store AS ({{incremental_ingest}}),
fetches AS (SELECT * FROM ({{good_fetches}}) SEMI JOIN ({{pending_months}}) USING (username, year, month)),
final_log AS (
    SELECT * FROM fetches
    UNION ALL
    SELECT * FROM fetch_log ANTI JOIN fetches USING (username, year, month)
)
SELECT final_log.*, coalesce(n_games, 0) AS n_games
FROM final_log LEFT JOIN ({{stored_months}}) USING (username, year, month)
