WITH sides AS (
    SELECT received_on, true AS is_new, product_category, gender, age_group, quantity, price_per_unit
    FROM {{clean}}
    UNION ALL
    SELECT received_on, false, product_category, gender, age_group, quantity, price_per_unit
    FROM stored_sales, (SELECT DISTINCT received_on FROM {{clean}})
), fields AS (
    SELECT received_on, is_new,
           unnest(['product_category', 'gender', 'age_group', 'quantity', 'price_per_unit']) AS field_name,
           unnest([product_category, gender, age_group, NULL, NULL]) AS label,
           unnest([NULL, NULL, NULL, quantity, price_per_unit]) AS number
    FROM sides
), counts AS (
    SELECT received_on, field_name, label, number,
           count(*) FILTER (is_new) AS new_rows, count(*) FILTER (NOT is_new) AS old_rows
    FROM fields GROUP BY ALL
), gaps AS (
    SELECT *, new_rows / sum(new_rows) OVER series - old_rows / nullif(sum(old_rows) OVER series, 0) AS gap
    FROM counts WINDOW series AS (PARTITION BY received_on, field_name)
), running AS (
    SELECT *, sum(gap) OVER (PARTITION BY received_on, field_name ORDER BY number) AS gap_so_far FROM gaps
)
SELECT received_on, field_name, sum(new_rows)::BIGINT AS delivery_rows,
       if(count(number) > 0, max(abs(gap_so_far)), sum(abs(gap)) / 2) AS distance
FROM running
GROUP BY received_on, field_name
