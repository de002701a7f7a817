-- One row per health figure.
SELECT unnest(['sleep_hours', 'resting_bpm', 'steps', 'caffeine_mg']) AS factor
