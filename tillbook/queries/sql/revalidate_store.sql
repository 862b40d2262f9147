WITH judged AS (
    SELECT *, concat_ws(',',
        if(age NOT BETWEEN 16 AND 100, 'age', NULL),
        if(quantity NOT BETWEEN 0.01 AND 500, 'quantity', NULL),
        if(price_per_unit NOT BETWEEN 0.01 AND 10000, 'price_per_unit', NULL)) AS failed_fields
    FROM stored_sales
)
SELECT * EXCLUDE (failed_fields) REPLACE (
           CASE WHEN failed_fields <> '' THEN age_group
                WHEN age < 30 THEN 'young' WHEN age < 60 THEN 'middle' ELSE 'senior' END AS age_group),
       if(failed_fields = '', 'store', 'quarantine') AS kept_in,
       failed_fields
FROM judged
