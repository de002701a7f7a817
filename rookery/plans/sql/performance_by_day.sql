SELECT day_of_week, {{tallies}}, wins / n_games AS win_rate,
       strftime(min(end_datetime)[1:10]::DATE, '%a') AS day_name
FROM games
GROUP BY day_of_week
ORDER BY day_of_week
