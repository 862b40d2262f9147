SELECT count(*) AS total_runs, coalesce(arg_max(COLUMNS('rows'), run_id), 0),
       coalesce(arg_max(run_timestamp, run_id), TIMESTAMP '2025-04-01 08:00:00') AS run_timestamp
FROM quality_log
