WITH entries AS ({{day_figures}}),
played AS (
    SELECT username, local_day, {{win_tallies}}, avg(my_accuracy) AS avg_my_accuracy
    FROM (SELECT DISTINCT * FROM ({{local_rows}}))
    GROUP BY ALL
), calendar AS (
    SELECT username, local_day, coalesce(n_games, 0) AS n_games, coalesce(wins, 0) AS wins, avg_my_accuracy, sleep_hours
    FROM played FULL JOIN entries USING (username, local_day)
)
SELECT *,
       (SELECT avg(entries.sleep_hours)
        FROM entries
        WHERE entries.username = calendar.username
          AND calendar.local_day - entries.local_day BETWEEN 0 AND 6) AS sleep_week
FROM calendar
