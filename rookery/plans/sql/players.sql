SELECT DISTINCT username FROM games
