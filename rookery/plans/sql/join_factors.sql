SELECT username, game_id, end_time, time_class, result, local_day, sleep_hours, resting_bpm, steps, caffeine_mg
FROM ({{local_rows}}) LEFT JOIN ({{day_figures}}) USING (username, local_day)
