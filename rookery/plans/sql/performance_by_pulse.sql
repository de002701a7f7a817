SELECT (floor(avg_bpm / 10) * 10)::INTEGER AS pulse_band, {{tallies}}, wins / n_games AS win_rate
FROM ({{heart_rate_in_games}})
WHERE n_readings > 0
GROUP BY pulse_band
ORDER BY pulse_band
