-- Each name takes the least label among its neighbours until no label can fall any further.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT lower(username) AS a, lower(coalesce(nullif(opponent, ''), username)) AS b FROM games
), links AS (
    SELECT unnest([a, b]) AS origin, unnest([b, a]) AS target FROM pairs
), labels (player_name, pool) USING KEY (player_name) AS (
    SELECT DISTINCT origin, origin FROM links
    UNION ALL
    SELECT known.player_name, min(changed.pool)
    FROM labels AS changed
    JOIN links ON origin = changed.player_name
    JOIN recurring.labels AS known ON known.player_name = target
    WHERE changed.pool < known.pool
    GROUP BY known.player_name
)
SELECT player_name, pool, count(*) OVER (PARTITION BY pool) AS pool_size FROM labels
