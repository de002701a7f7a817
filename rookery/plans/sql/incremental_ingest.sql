WITH loaded AS (
    SELECT *
    FROM ({{archive_games}}) SEMI JOIN ({{pending_months}}) USING (username, year, month)
    WHERE time_class IN ('rapid', 'blitz')
)
{{merged_store}}
