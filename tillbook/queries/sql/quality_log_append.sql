SELECT * FROM quality_log
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM quality_log), *, TIMESTAMP '2025-04-01 08:00:00'
FROM {{quality_report}}
