SELECT hours_awake, {{tallies}}, wins / n_games AS win_rate
FROM (SELECT result, floor(hours_awake)::INTEGER AS hours_awake FROM ({{last_sleep_before_game}}))
WHERE hours_awake IS NOT NULL
GROUP BY hours_awake
ORDER BY hours_awake
