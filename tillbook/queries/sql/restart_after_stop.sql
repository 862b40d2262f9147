SELECT 'stored_sales' AS store_name, count(*) AS row_count, sum(total_amount) AS control_total,
       max(sale_ts)::DATE AS latest_day
FROM {{insert_new_sales}}
UNION ALL
SELECT 'sales_summary', count(*), sum(metric_value), max(summary_date) FROM {{incremental_run}}
UNION ALL
SELECT 'summary_history', count(*), sum(metric_value), max(summary_date)
FROM {{summary_history_append}}
UNION ALL
SELECT 'quality_log', count(*), sum(rows_output_clean), max(run_timestamp)::DATE
FROM {{quality_log_append}}
UNION ALL
SELECT 'load_checkpoint', count(*), NULL, max(last_processed_date)
FROM (
    SELECT last_processed_date FROM load_checkpoint WHERE NOT EXISTS (FROM {{batch}})
    UNION ALL
    SELECT max(sale_ts)::DATE FROM {{batch}} HAVING count(*) > 0
)
