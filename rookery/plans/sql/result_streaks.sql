SELECT username,
       coalesce(max(n) FILTER (result = 'win'), 0) AS longest_win_streak,
       coalesce(max(n) FILTER (result = 'loss'), 0) AS longest_loss_streak,
       arg_max(result, last_place) AS current_result,
       arg_max(n, last_place) AS current_length
FROM (SELECT username, result, streak, count(*) AS n, max(place) AS last_place FROM ({{games_in_streaks}}) GROUP BY ALL)
GROUP BY ALL
