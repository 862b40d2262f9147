SELECT row_number() OVER (ORDER BY run_id) AS run_no, run_id, total_rows_input, rows_output_clean,
       if(total_rows_dropped = 0, 'Clean', 'Issues') AS run_status
FROM quality_log
