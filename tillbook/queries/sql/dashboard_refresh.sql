WITH figures AS (
    SELECT slice_id, 'slice_kpis' AS panel, unique_customers::DOUBLE AS figure FROM {{slice_kpis}}
    UNION ALL SELECT slice_id, 'daily_revenue_ma7', moving_average FROM {{daily_revenue_ma7}}
    UNION ALL SELECT slice_id, 'monthly_revenue', revenue FROM {{monthly_revenue}}
    UNION ALL SELECT slice_id, 'revenue_shares', revenue FROM {{revenue_shares}}
    UNION ALL SELECT slice_id, 'revenue_by_age_group', revenue FROM {{revenue_by_age_group}}
    UNION ALL SELECT slice_id, 'units_by_month_category', units FROM {{units_by_month_category}}
    UNION ALL SELECT slice_id, 'revenue_by_category_gender', revenue FROM {{revenue_by_category_gender}}
    UNION ALL SELECT slice_id, 'order_value_histogram', transactions FROM {{order_value_histogram}}
    UNION ALL SELECT slice_id, 'age_histogram', transactions FROM {{age_histogram}}
), expected AS (
    SELECT slice_id,
           unnest(['slice_kpis', 'daily_revenue_ma7', 'monthly_revenue', 'revenue_shares',
                   'revenue_by_age_group', 'units_by_month_category', 'revenue_by_category_gender',
                   'order_value_histogram', 'age_histogram']) AS panel
    FROM dashboard_slices
)
SELECT slice_id, panel, count(figure) AS row_count, coalesce(sum(figure), 0) AS control_total
FROM expected LEFT JOIN figures USING (slice_id, panel)
GROUP BY ALL
