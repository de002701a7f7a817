-- The 20 stored columns, in order.
game_id, username, color, opponent, my_rating, opponent_rating, result, result_detail, time_class,
time_control, end_time, end_datetime, hour_of_day, day_of_week, eco_code, num_moves, my_accuracy,
opponent_accuracy, pgn, fen
