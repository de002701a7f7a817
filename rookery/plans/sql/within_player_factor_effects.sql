WITH centred AS (
    SELECT username, factor,
           x - avg(x) OVER own AS dx,
           (result = 'win')::INTEGER - avg((result = 'win')::INTEGER) OVER own AS dy,
           count(DISTINCT x) OVER own > 1 AS varies
    FROM (SELECT DISTINCT * FROM ({{local_rows}})) JOIN ({{day_values}}) USING (username, local_day)
    WINDOW own AS (PARTITION BY username, factor)
)
SELECT factor, count(DISTINCT username) AS n_players, count(dx) AS n_pairs,
       if(bool_or(varies), sum(dx * dy) / sum(dx * dx), NULL) AS slope
FROM ({{factor_names}}) LEFT JOIN centred USING (factor)
GROUP BY ALL
