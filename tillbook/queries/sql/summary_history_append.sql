WITH run AS (
    SELECT coalesce(max(run_id), 0) + 1 AS run_id FROM quality_log HAVING EXISTS (FROM {{batch}})
)
SELECT * FROM summary_history ANTI JOIN run USING (run_id)
UNION ALL
SELECT run_id, 'batch', summary.* FROM run, {{batch|summarised}} AS summary
UNION ALL
SELECT run_id, 'cumulative', summary.* FROM run, {{insert_new_sales|summarised}} AS summary
