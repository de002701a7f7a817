WITH loaded AS (SELECT * FROM ({{archive_games}}) WHERE time_class IN ('rapid', 'blitz'))
{{latest_loaded}}
