WITH elements AS ({{payload_elements}})
SELECT payload_id, username, time_class FROM ({{typed_elements}}) WHERE time_class IN ('rapid', 'blitz')
