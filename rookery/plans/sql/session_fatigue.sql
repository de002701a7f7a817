WITH placed AS (
    SELECT *, least(row_number() OVER sitting, 10)::INTEGER AS game_in_session,
           lag(result, 1, 'none') OVER sitting AS previous_result
    FROM ({{games_in_sittings}})
    WINDOW sitting AS (PARTITION BY username, session_number ORDER BY end_time, game_id)
)
SELECT game_in_session, previous_result, {{win_tallies}}, wins / n_games AS win_rate,
       avg(my_accuracy) AS avg_my_accuracy
FROM placed
GROUP BY game_in_session, previous_result
