WITH elements AS ({{payload_elements}})
SELECT payload_id, username,
       CASE WHEN json_type(game) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN coalesce(time_class, '') NOT IN ('rapid', 'blitz') THEN 'other_class'
            WHEN NOT has_sides THEN 'missing_side'
            WHEN end_time IS NULL THEN 'no_end_time'
            ELSE 'kept'
       END AS verdict
FROM ({{typed_elements}})
