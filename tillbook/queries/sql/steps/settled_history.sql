-- Each figure of the history once, from its last attempt.
SELECT *, count(*) OVER figure AS attempts
FROM summary_history
WINDOW figure AS (PARTITION BY run_id, summary_scope, summary_date, metric, dimension)
QUALIFY row_number() OVER (figure ORDER BY run_timestamp DESC, metric_value DESC) = 1
