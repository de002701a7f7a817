SELECT DISTINCT username, game_id, reading_id, end_time, result, bpm
FROM games JOIN heart_readings USING (username)
WHERE bpm > 0 AND measured_at > to_timestamp(end_time - 600) AND measured_at <= to_timestamp(end_time)
