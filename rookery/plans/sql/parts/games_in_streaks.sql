-- Each game once, with its place in the player's history. The games of a streak share `result` and `streak`.
SELECT *,
       row_number() OVER (PARTITION BY username ORDER BY end_time, game_id) AS place,
       place - row_number() OVER (PARTITION BY username, result ORDER BY end_time, game_id) AS streak
FROM ({{unique_games}})
