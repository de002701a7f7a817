SELECT * FROM games
