SELECT count(*) AS total_games,
       printf('%.3f', avg((result = 'win')::INTEGER))::DOUBLE AS win_rate,
       count(*) FILTER (result = 'win') AS wins,
       count(*) FILTER (result = 'loss') AS losses,
       count(*) FILTER (result = 'draw') AS draws,
       arg_min(end_datetime, end_time) AS first_game,
       arg_max(end_datetime, end_time) AS last_game,
       count(DISTINCT username) AS n_players,
       (SELECT coalesce(list(kind ORDER BY n_games DESC, time_class), [])
        FROM ({{games_by_type}}) AS kind) AS games_by_type,
       printf('%.1f', coalesce(avg(my_accuracy), 0))::DOUBLE AS avg_my_accuracy
FROM games
