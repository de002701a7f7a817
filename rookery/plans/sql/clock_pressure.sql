WITH clocked AS (
    SELECT *, regexp_extract_all(pgn, '\[%clk (\d+:\d\d:\d\d(\.\d+)?)\]', 1) AS marks
    FROM ({{unique_games}})
    WHERE regexp_full_match(time_control, '\d{1,9}(\+\d{1,9})?')
), readings AS (
    SELECT *, generate_subscripts(marks, 1) AS turn, string_split(unnest(marks), ':')::DECIMAL(18, 6)[] AS clock
    FROM clocked
), judged AS (
    SELECT username, game_id, time_control, result, result_detail,
           bool_or((clock[1] * 3600 + clock[2] * 60 + clock[3]) * 10 < split_part(time_control, '+', 1)::INTEGER)
               AS short_of_time
    FROM readings
    WHERE (turn % 2 = 1) = (color = 'white')
    GROUP BY ALL
)
SELECT time_control, short_of_time, {{win_tallies}},
       count(*) FILTER (result_detail = 'timeout') AS timeouts, wins / n_games AS win_rate
FROM judged
GROUP BY time_control, short_of_time
