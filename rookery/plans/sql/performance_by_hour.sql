SELECT hour_of_day, {{tallies}}, wins / n_games AS win_rate
FROM games
GROUP BY hour_of_day
ORDER BY hour_of_day
