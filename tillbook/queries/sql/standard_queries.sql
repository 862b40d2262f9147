WITH categories AS (
    SELECT product_category AS label, sum(quantity::DECIMAL(28, 4)) AS amount
    FROM stored_sales GROUP BY ALL
), genders AS (
    SELECT gender AS label, round(sum(total_amount::DECIMAL(28, 4)), 2) AS amount
    FROM stored_sales GROUP BY ALL
), days AS (
    SELECT sale_ts::DATE::VARCHAR AS label, round(sum(total_amount::DECIMAL(28, 4)), 2) AS amount
    FROM stored_sales GROUP BY ALL
)
SELECT query_name, row_no::INT AS row_no, label, amount::DOUBLE AS amount
FROM (
    SELECT 'top_categories' AS query_name, row_number() OVER (ORDER BY amount DESC, label) AS row_no, *
    FROM categories QUALIFY row_no <= 5
    UNION ALL
    SELECT 'revenue_by_gender', row_number() OVER (ORDER BY amount DESC, label), label,
           amount::DECIMAL(38, 4)
    FROM genders
    UNION ALL
    SELECT 'latest_daily', row_number() OVER (ORDER BY label DESC) AS row_no, label,
           amount::DECIMAL(38, 4)
    FROM days QUALIFY row_no <= 5
)
