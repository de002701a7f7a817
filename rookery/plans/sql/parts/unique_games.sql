-- Each stored game once.
SELECT DISTINCT * FROM games
