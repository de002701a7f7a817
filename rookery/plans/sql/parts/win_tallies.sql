-- The columns that count a group's games and wins.
count(*) AS n_games,
count(*) FILTER (result = 'win') AS wins
