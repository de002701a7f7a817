-- Every stored row with its player's local day and hour.
SELECT games.*,
       timezone(coalesce(time_zone, 'UTC'), to_timestamp(end_time)) AS local_time,
       local_time::DATE AS local_day,
       hour(local_time) AS local_hour
FROM games LEFT JOIN ({{zones}}) USING (username)
