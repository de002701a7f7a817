SELECT * FROM ({{opening_stats}}) WHERE n_games >= 10 ORDER BY win_rate, n_games DESC, eco_code LIMIT 5
