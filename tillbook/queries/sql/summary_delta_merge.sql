SELECT summary_date, metric, dimension, old.metric_value AS old_value,
       added.metric_value AS added_value,
       coalesce(old.metric_value, 0) + coalesce(added.metric_value, 0) AS metric_value
FROM {{stored|summarised}} AS old
FULL JOIN {{batch|first_per_id|unseen|summarised}} AS added USING (summary_date, metric, dimension)
