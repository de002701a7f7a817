WITH elements AS ({{payload_elements}})
SELECT payload_id, {{game_columns}}
FROM ({{flattened_elements}})
