WITH monthly AS (
    SELECT product_category, sale_year, sale_month, sale_year * 12 + sale_month AS month_no,
           sum(total_amount::DECIMAL(28, 4)) AS exact
    FROM stored_sales GROUP BY ALL
)
SELECT this.product_category, this.sale_year, this.sale_month, this.exact::DOUBLE AS revenue,
       revenue / nullif(month_ago.exact, 0) AS month_ratio,
       revenue / nullif(year_ago.exact, 0) AS year_ratio,
       sum(this.exact) OVER (
           PARTITION BY this.product_category, this.sale_year ORDER BY this.sale_month
       )::DOUBLE AS ytd_revenue,
       rank() OVER (PARTITION BY this.month_no ORDER BY this.exact DESC)::INT AS month_rank
FROM monthly AS this
LEFT JOIN monthly AS month_ago
  ON month_ago.product_category = this.product_category AND month_ago.month_no = this.month_no - 1
LEFT JOIN monthly AS year_ago
  ON year_ago.product_category = this.product_category AND year_ago.month_no = this.month_no - 12
