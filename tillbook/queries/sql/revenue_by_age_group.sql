SELECT slice_id, age_group,
       coalesce(list_position(['<18', '18-25', '26-35', '36-45', '46-60', '60+'], age_group), 7) AS band_no,
       revenue, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY slice_id), 0) AS share_pct
FROM (SELECT slice_id, age_group, sum(total_amount) AS revenue FROM {{slice_sales}} GROUP BY ALL)
