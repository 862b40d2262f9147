SELECT sale_year, sale_month,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_inserted,
       coalesce(sum(total_amount) FILTER (added), 0) AS revenue_inserted,
       sum(total_amount) AS revenue_after
FROM (SELECT *, false AS added FROM stored_sales
      UNION ALL
      SELECT *, true FROM {{clean|first_per_id|unseen}})
GROUP BY ALL
