SELECT received_on,
       CASE WHEN age IS NULL THEN 'Unknown'
            WHEN age < 18 THEN '<18'
            WHEN age BETWEEN 18 AND 25 THEN '18-25'
            WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 45 THEN '36-45'
            WHEN age BETWEEN 46 AND 60 THEN '46-60'
            ELSE '60+' END AS age_group,
       count(*) AS row_count,
       count(*) FILTER (floor(age) IN (25, 35, 45) AND age > floor(age)) AS between_bands,
       count(*) FILTER (age NOT BETWEEN 0 AND 120) AS out_of_range
FROM {{raw_feed|typed}}
GROUP BY ALL
