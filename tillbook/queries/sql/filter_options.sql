WITH labels AS (
    SELECT DISTINCT 'product_category' AS filter_name, product_category AS label FROM stored_sales
    UNION ALL
    SELECT DISTINCT 'gender', gender FROM stored_sales
)
SELECT filter_name, (1 + row_number() OVER (PARTITION BY filter_name ORDER BY label))::INT AS option_no,
       label
FROM labels
UNION ALL
VALUES ('product_category', 1, 'All'), ('gender', 1, 'All')
