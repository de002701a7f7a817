WITH main_classes AS (
    SELECT username, time_class AS main_class
    FROM games
    GROUP BY username, time_class
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, time_class) = 1
), summaries AS (
    SELECT username, {{tallies}},
           arg_min(end_datetime, end_time) AS first_game,
           arg_max(end_datetime, end_time) AS last_game,
           coalesce(avg(my_accuracy), 0) AS avg_my_accuracy
    FROM games
    GROUP BY ALL
)
SELECT username, n_games AS total_games, wins, losses, draws, wins / n_games AS win_rate, first_game, last_game,
       main_class, avg_my_accuracy
FROM summaries JOIN main_classes USING (username)
