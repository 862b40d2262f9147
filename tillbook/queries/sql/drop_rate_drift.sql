SELECT run_id,
       total_rows_dropped / nullif(total_rows_input, 0) AS drop_rate,
       sum(total_rows_dropped) OVER earlier / nullif(sum(total_rows_input) OVER earlier, 0)
           AS baseline_rate,
       drop_rate IS NOT NULL AND baseline_rate IS NOT NULL
           AND 2 * total_rows_dropped * sum(total_rows_input) OVER earlier
             > 3 * total_rows_input * sum(total_rows_dropped) OVER earlier AS is_alert
FROM quality_log
WINDOW earlier AS (ORDER BY run_id ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
