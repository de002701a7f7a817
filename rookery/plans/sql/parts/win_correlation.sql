-- The columns that count the values `x` and correlate them with winning.
count(x) AS n_pairs,
CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT result = 'win') FILTER (x IS NOT NULL) > 1
     THEN corr(x, (result = 'win')::INTEGER)
END AS pearson_r
