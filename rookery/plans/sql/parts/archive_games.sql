-- Every valid game of every good response, flattened, with its origin.
WITH elements AS ({{archive_elements}})
{{flattened_elements}}
