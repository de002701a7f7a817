SELECT payload_id, username, color, opponent, my_rating, opponent_rating, my_accuracy, opponent_accuracy
FROM ({{normalize_games}})
