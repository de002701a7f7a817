-- Every monthly response, with its body as `document` if the response is good.
SELECT * EXCLUDE (body),
       CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
            THEN TRY_CAST(body AS JSON)
       END AS document
FROM monthly_archives
