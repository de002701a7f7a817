WITH loaded AS (
    SELECT *
    FROM ({{archive_games}}) SEMI JOIN ({{archive_months}}) USING (username, year, month)
    WHERE time_class IN ('rapid', 'blitz')
)
{{latest_loaded}}
