SELECT * FROM fetch_log
