WITH binned AS (
    SELECT slice_id, gender,
           min(age) OVER (PARTITION BY slice_id) AS lo,
           max(age) OVER (PARTITION BY slice_id) AS hi,
           if(hi = lo, 1, least(floor(25 * (age - lo) / (hi - lo)) + 1, 25))::INT AS bin_no
    FROM {{slice_sales}}
)
SELECT slice_id, gender, bin_no, lo + (hi - lo) * (bin_no - 1) / 25 AS bin_low,
       lo + (hi - lo) * bin_no / 25 AS bin_high, count(*) AS transactions
FROM binned
GROUP BY ALL
