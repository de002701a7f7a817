SELECT time_class, hour_of_day, {{tallies}}, wins / n_games AS win_rate
FROM incoming_games
WHERE arrival_id IN (SELECT max(arrival_id) FROM incoming_games GROUP BY username, game_id)
GROUP BY time_class, hour_of_day
