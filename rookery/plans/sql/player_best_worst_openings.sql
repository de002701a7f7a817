WITH scores AS (
    SELECT username, eco_code, {{win_tallies}}, wins / n_games AS win_rate, unnest(['best', 'worst']) AS ranking
    FROM games
    WHERE eco_code IS NOT NULL
    GROUP BY username, eco_code
    HAVING n_games >= 10
)
SELECT username, ranking,
       row_number() OVER (
           PARTITION BY username, ranking ORDER BY if(ranking = 'best', -win_rate, win_rate), n_games DESC, eco_code
       )::INTEGER AS place,
       eco_code, n_games, wins, win_rate
FROM scores
QUALIFY place <= 5
