WITH runs AS (
    SELECT * FROM quality_log
    UNION ALL
    SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM quality_log), sum(COLUMNS('rows'))::BIGINT,
           TIMESTAMP '2025-04-01 08:00:00'
    FROM {{csv_judged|counted}}
)
SELECT 'summary' AS export_name, summary_date::VARCHAR AS entry, metric, dimension, metric_value,
       run_timestamp
FROM {{csv_judged|labelled|enriched|newer|first_per_id|unseen|with_stored|summarised}}
UNION ALL
SELECT 'quality_log', run_id::VARCHAR, counter, 'all', amount::DOUBLE, run_timestamp
FROM (UNPIVOT runs ON COLUMNS('rows') INTO NAME counter VALUE amount)
