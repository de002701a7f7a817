WITH sightings AS (
    SELECT *,
           if(color = 'white', lower(username), lower(nullif(opponent, ''))) AS white_name,
           if(color = 'black', lower(username), lower(nullif(opponent, ''))) AS black_name,
           CASE result WHEN 'draw' THEN 'draw'
                       WHEN 'win' THEN color
                       ELSE if(color = 'white', 'black', 'white')
           END AS winner
    FROM ({{unique_games}})
    WHERE game_id <> ''
)
SELECT game_id, white_name, black_name, winner, end_time,
       count(DISTINCT username) OVER game AS n_views,
       count(DISTINCT winner) OVER game = 1 AS views_agree
FROM sightings
WINDOW game AS (PARTITION BY game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY color DESC, username) = 1
