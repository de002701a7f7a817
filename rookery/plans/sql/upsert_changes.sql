WITH latest AS (
    SELECT *, count(*) OVER versions AS n_versions
    FROM incoming_games
    WINDOW versions AS (PARTITION BY username, game_id)
    QUALIFY arrival_id = max(arrival_id) OVER versions
), paired AS (
    SELECT username, game_id, arrival_id, n_versions, stored.color IS NULL AS is_new,
           to_json(latest) AS new_row, to_json(stored) AS old_row
    FROM latest LEFT JOIN ({{unique_games}}) AS stored USING (username, game_id)
), compared AS (
    SELECT *,
           list_filter(json_keys(old_row), lambda name: (new_row ->> name) IS DISTINCT FROM (old_row ->> name))
               AS changed
    FROM paired
)
SELECT username, game_id, arrival_id, n_versions,
       CASE WHEN is_new THEN 'insert' WHEN changed = [] THEN 'unchanged' ELSE 'update' END AS change,
       if(change = 'update', array_to_string(changed, ','), '') AS changed_columns
FROM compared
