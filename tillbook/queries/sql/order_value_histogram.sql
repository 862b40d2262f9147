WITH binned AS (
    SELECT slice_id, product_category,
           min(total_amount) OVER (PARTITION BY slice_id) AS lo,
           max(total_amount) OVER (PARTITION BY slice_id) AS hi,
           if(hi = lo, 1, least(floor(30 * (total_amount - lo) / (hi - lo)) + 1, 30))::INT AS bin_no
    FROM {{slice_sales}}
)
SELECT slice_id, product_category, bin_no, lo + (hi - lo) * (bin_no - 1) / 30 AS bin_low,
       lo + (hi - lo) * bin_no / 30 AS bin_high, count(*) AS transactions
FROM binned
GROUP BY ALL
