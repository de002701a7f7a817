SELECT username, game_id, result, count(bpm) AS n_readings, avg(bpm) AS avg_bpm, max(bpm) AS max_bpm
FROM ({{unique_games}}) LEFT JOIN ({{stream_heart_rate_join}}) USING (username, game_id, result)
GROUP BY ALL
