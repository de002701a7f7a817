SELECT * FROM ({{opening_stats}}) ORDER BY n_games DESC, eco_code LIMIT 10
