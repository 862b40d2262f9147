SELECT row_number() OVER (ORDER BY run_id) AS run_no, *,
       if(total_rows_dropped = 0, 'Clean', 'Issues') AS run_status
FROM (FROM quality_log ORDER BY run_id DESC LIMIT 4)
