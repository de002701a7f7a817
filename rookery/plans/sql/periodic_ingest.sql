WITH runs(run_number, horizon) AS (VALUES (1, epoch(TIMESTAMP '2025-03-19 23:30:00')), (2, 1e18), (3, 1e18)),
answered AS (
    SELECT username, year, month, min(run_number) AS first_run
    FROM ({{archive_bodies}}) JOIN runs ON fetched_at < horizon
    WHERE document IS NOT NULL
    GROUP BY ALL
), due AS (
    SELECT runs.*, username, year, month, coalesce(first_run <= run_number, false) AS loads
    FROM ({{pending_months}}) LEFT JOIN answered USING (username, year, month), runs
    WHERE (year = 2025 AND month = 3) OR coalesce(run_number <= first_run, true)
), loaded AS (
    SELECT DISTINCT run_number, username, game_id
    FROM ({{archive_games}}) JOIN due USING (username, year, month)
    WHERE time_class IN ('rapid', 'blitz') AND fetched_at < horizon
), added AS (
    SELECT min(run_number) AS run_number
    FROM loaded ANTI JOIN games USING (username, game_id)
    GROUP BY username, game_id
), counted AS (
    SELECT run_number,
           (SELECT count(*) FROM due WHERE due.run_number = runs.run_number) AS n_pending,
           (SELECT count(*) FROM due WHERE due.run_number = runs.run_number AND loads) AS n_loaded,
           (SELECT count(*) FROM due WHERE due.run_number = runs.run_number AND NOT loads) AS n_failed,
           (SELECT count(*) FROM loaded WHERE loaded.run_number = runs.run_number) AS n_games,
           (SELECT count(*) FROM added WHERE added.run_number = runs.run_number) AS n_added,
           (SELECT count(*) FROM added WHERE added.run_number <= runs.run_number)
               + (SELECT count(*) FROM ({{unique_games}})) AS total_games
    FROM runs
)
SELECT run_number,
       CASE WHEN n_pending = 0 THEN 'up_to_date' WHEN n_loaded = 0 THEN 'failed'
            WHEN n_failed > 0 THEN 'partial' ELSE 'complete'
       END AS status,
       * EXCLUDE (run_number)
FROM counted
