-- The columns that count a group of games by result.
count(*) AS n_games,
count(*) FILTER (result = 'win') AS wins,
count(*) FILTER (result = 'loss') AS losses,
count(*) FILTER (result = 'draw') AS draws
