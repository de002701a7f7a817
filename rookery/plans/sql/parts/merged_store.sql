-- The store after the games in `loaded` were merged into it.
SELECT * FROM ({{latest_loaded}})
UNION ALL
SELECT * FROM ({{unique_games}}) ANTI JOIN loaded USING (username, game_id)
