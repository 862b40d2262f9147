SELECT file_name, if(rows_output_clean = 0, 'no_clean_rows', status) AS status,
       counters.* EXCLUDE (file_name)
FROM {{csv_file_checks}}
LEFT JOIN (SELECT file_name, sum(COLUMNS('rows'))::BIGINT
           FROM {{csv_feed|typed|judged|counted}} GROUP BY file_name) AS counters USING (file_name)
