-- Each delivered payload once.
SELECT DISTINCT payload_id, username, TRY_CAST(payload AS JSON) AS game FROM game_payloads
