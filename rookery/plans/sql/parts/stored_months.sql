-- Distinct games per player and UTC month in `store`.
SELECT username, end_datetime[1:4]::INTEGER AS year, end_datetime[6:7]::INTEGER AS month,
       count(DISTINCT game_id) AS n_games
FROM store
GROUP BY ALL
