WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY product_category) AS buyers
    FROM (SELECT DISTINCT customer_id, product_category FROM stored_sales)
)
SELECT a.product_category AS category_a, b.product_category AS category_b,
       count(*) AS customers_both, customers_both / a.buyers AS confidence,
       confidence / (b.buyers / (SELECT count(DISTINCT customer_id) FROM owned)) AS lift
FROM owned AS a JOIN owned AS b USING (customer_id)
WHERE a.product_category <> b.product_category
GROUP BY category_a, category_b, a.buyers, b.buyers
