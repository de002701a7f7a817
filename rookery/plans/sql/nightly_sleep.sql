-- A sweep over starts and ends: the player is asleep while more stretches have started than ended.
WITH events AS (
    SELECT username, unnest([fell_asleep, woke_up]) AS moment, unnest([1, -1]) AS step
    FROM sleep_logs
    WHERE woke_up > fell_asleep
), depths AS (
    SELECT username, moment, sum(sum(step)) OVER (PARTITION BY username ORDER BY moment) AS depth
    FROM events
    GROUP BY username, moment
), moments AS (
    SELECT *, min(moment) FILTER (depth = 0) OVER (PARTITION BY username ORDER BY moment DESC) AS woke_up FROM depths
), periods AS (
    SELECT username, woke_up, (epoch_us(woke_up) - epoch_us(min(moment))) / 3.6e9 AS slept
    FROM moments
    GROUP BY username, woke_up
)
SELECT username, timezone(coalesce(time_zone, 'UTC'), woke_up)::DATE AS local_day,
       count(*) AS n_periods, sum(slept) AS sleep_hours, max(slept) AS longest_hours
FROM periods LEFT JOIN ({{zones}}) USING (username)
GROUP BY ALL
