SELECT eco_code, {{win_tallies}}, avg(my_accuracy) AS avg_my_accuracy, avg(num_moves) AS avg_moves,
       wins / n_games AS win_rate
FROM games
WHERE eco_code IS NOT NULL
GROUP BY eco_code
HAVING n_games >= 5
ORDER BY n_games DESC, eco_code
