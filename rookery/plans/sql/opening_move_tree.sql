WITH played AS (
    SELECT color, result, unnest([1, 2, 3, 4, 5, 6]) AS depth,
           list_filter(
               string_split_regex(
                   regexp_replace(regexp_replace(pgn, '(?s)\{.*?\}', ' ', 'g'), '(?s)\[.*?\]', ' ', 'g'), '[\s\v]'
               ),
               lambda word: regexp_matches(word, '^[A-Za-z]')
           ) AS moves
    FROM ({{unique_games}})
)
SELECT color, array_to_string(moves[1:depth], ' ') AS line, depth, {{tallies}}
FROM played
WHERE len(moves) >= depth
GROUP BY ALL
HAVING n_games >= 5
