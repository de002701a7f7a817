WITH named AS (
    SELECT username, game_id, color, result,
           CASE lower(username) WHEN lower(regexp_extract_all(pgn, '\[White "([^"]*)"\]', 1)[1]) THEN 'white'
                                WHEN lower(regexp_extract_all(pgn, '\[Black "([^"]*)"\]', 1)[1]) THEN 'black'
           END AS text_color,
           CASE regexp_extract(pgn, '\[Result "([^"]*)"\]', 1)
               WHEN '1/2-1/2' THEN 'draw'
               WHEN '1-0' THEN if(coalesce(text_color, color) = 'white', 'win', 'loss')
               WHEN '0-1' THEN if(coalesce(text_color, color) = 'black', 'win', 'loss')
           END AS text_result
    FROM ({{unique_games}})
)
SELECT *, CASE WHEN text_color <> color THEN 'color_differs'
               WHEN text_result <> result THEN 'result_differs'
               WHEN text_color IS NULL OR text_result IS NULL THEN 'unconfirmed'
               ELSE 'confirmed'
          END AS verdict
FROM named
