SELECT played.username, game_id, result, sleep_id,
       (epoch_us(woke_up) - epoch_us(fell_asleep)) / 3.6e9 AS hours_slept,
       (end_time * 1000000 - epoch_us(woke_up)) / 3.6e9 AS hours_awake
FROM ({{unique_games}}) AS played
LEFT JOIN (SELECT * FROM sleep_logs WHERE woke_up > fell_asleep) AS sleep
  ON sleep.username = played.username AND woke_up BETWEEN to_timestamp(end_time - 86400) AND to_timestamp(end_time)
QUALIFY row_number() OVER (PARTITION BY played.username, game_id ORDER BY woke_up DESC, sleep_id DESC) = 1
