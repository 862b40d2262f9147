SELECT run_id, summary_scope, count(*) AS cell_count, sum(attempts - 1)::BIGINT AS surplus_rows,
       coalesce(sum(metric_value) FILTER (metric = 'daily_total_revenue'), 0) AS daily_total,
       coalesce(sum(metric_value) FILTER (metric = 'revenue_by_gender'), 0) AS gender_total,
       coalesce(sum(metric_value) FILTER (metric = 'revenue_by_category'), 0) AS category_total,
       greatest(daily_total, gender_total, category_total)
           - least(daily_total, gender_total, category_total) <= 0.005 AS is_balanced
FROM {{settled_history}}
GROUP BY run_id, summary_scope
