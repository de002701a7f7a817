WITH monthly AS (
    SELECT date_trunc('month', end_datetime[1:10]::DATE) AS first_day, eco_code, {{win_tallies}},
           count(*) / sum(count(*)) OVER (PARTITION BY first_day) AS share
    FROM ({{unique_games}})
    WHERE eco_code IS NOT NULL
    GROUP BY first_day, eco_code
)
SELECT strftime(first_day, '%Y-%m') AS end_month, eco_code, n_games, wins / n_games AS win_rate, share,
       (SELECT sum(if(earlier.eco_code = monthly.eco_code, earlier.share, 0))
        FROM monthly AS earlier
        WHERE earlier.first_day = monthly.first_day - INTERVAL 1 MONTH) AS previous_share
FROM monthly
