WITH daily AS (
    SELECT run_id, summary_date, metric_value FROM {{settled_history}}
    WHERE summary_scope = 'cumulative' AND metric = 'daily_total_revenue' AND dimension = 'all'
), runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
           lag(max(summary_date)) OVER (ORDER BY run_id) AS published_until
    FROM daily GROUP BY run_id
)
SELECT runs.run_id, days.summary_date, previous_run_id, old.metric_value AS old_value,
       new.metric_value AS new_value
FROM runs
JOIN (SELECT DISTINCT summary_date FROM daily) AS days ON days.summary_date <= published_until
LEFT JOIN daily AS old ON old.run_id = previous_run_id AND old.summary_date = days.summary_date
LEFT JOIN daily AS new ON new.run_id = runs.run_id AND new.summary_date = days.summary_date
WHERE abs(new_value - old_value) > 0.005 OR (old_value IS NULL) <> (new_value IS NULL)
