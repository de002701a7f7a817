WITH elements AS ({{payload_elements}})
SELECT payload_id, username, url, end_time FROM ({{typed_elements}}) WHERE has_sides AND end_time IS NOT NULL
