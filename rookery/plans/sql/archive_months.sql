WITH entries AS (
    SELECT username, unnest(json_extract(TRY_CAST(body AS JSON), '$.archives[*]')) AS entry
    FROM archive_lists
    WHERE http_status = 200
), paths AS (
    SELECT username, string_split(rtrim(entry ->> '$', '/'), '/') AS segments
    FROM entries
    WHERE json_type(entry) = 'VARCHAR'
)
SELECT DISTINCT username, segments[-2]::INTEGER AS year, segments[-1]::INTEGER AS month
FROM paths
WHERE regexp_full_match(segments[-2], '[0-9]{1,9}') AND regexp_full_match(segments[-1], '[0-9]{1,9}')
