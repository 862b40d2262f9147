SELECT *, avg(revenue) OVER (PARTITION BY slice_id ORDER BY sale_day ROWS 6 PRECEDING) AS moving_average
FROM (SELECT slice_id, sale_ts::DATE AS sale_day, sum(total_amount) AS revenue
      FROM {{slice_sales}} GROUP BY ALL)
