-- One row for each figure that a player's day has.
SELECT username, local_day, factor, x
FROM (SELECT username, local_day, COLUMNS(* EXCLUDE (username, local_day))::DOUBLE FROM ({{day_figures}}))
UNPIVOT (x FOR factor IN (sleep_hours, resting_bpm, steps, caffeine_mg))
