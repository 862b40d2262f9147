-- Each line that has content, split into unquoted fields and numbered from 1 within its file.
WITH unmarked AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name)
                THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS line
    FROM csv_lines
)
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
       ) AS fields
FROM unmarked
WHERE regexp_matches(line, '[^ \t]')
