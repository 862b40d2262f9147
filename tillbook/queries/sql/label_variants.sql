SELECT *, count(*) OVER (PARTITION BY field_name, clean_label) AS variants
FROM (
    SELECT 'gender' AS field_name, gender AS raw_label, clean_gender AS clean_label,
           count(*) AS row_count
    FROM {{raw_feed|labelled}} GROUP BY ALL
    UNION ALL
    SELECT 'product_category', product_category, clean_category, count(*)
    FROM {{raw_feed|labelled}} GROUP BY ALL
)
WHERE raw_label IS NOT NULL
