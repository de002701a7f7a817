WITH names AS (
    SELECT lower(username) AS player, first(username ORDER BY untracked, username) AS name
    FROM (
        SELECT username, false AS untracked FROM tracked_players
        UNION SELECT username, true FROM games
        UNION SELECT username, true FROM fetch_log
    )
    GROUP BY ALL
)
SELECT games.* REPLACE (name AS username)
FROM games JOIN names ON lower(games.username) = player
QUALIFY row_number() OVER (PARTITION BY name, game_id ORDER BY games.username <> name, games.username) = 1
