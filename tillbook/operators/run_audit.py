"""Audit queries on past runs, based on the audit log and the summary history.

Runs are ordered by ``run_id``, never by timestamp. The log has one row per run regardless of data
volume, so unpartitioned windows over it stay small.
"""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import run_status
from tillbook.functions.literals import timestamp_literal
from tillbook.operators.summary import (
    CATEGORY_REVENUE,
    DAILY_REVENUE,
    GENDER_REVENUE,
    SUMMARY_KEY,
    select_metric,
)
from tillbook.schemas import COUNTERS, QUALITY_LOG

# Display label for each drop counter.
ISSUE_LABELS = {
    "duplicate_rows_dropped": "Duplicates",
    "rows_dropped_null_required": "Nulls",
    "rows_dropped_type_conversion": "Type Errors",
    "rows_dropped_business_rules": "Business Rules",
}

HALF_A_CENT = 0.005


def run_history(log: DataFrame) -> DataFrame:
    """Return every run with its counters, 1-based ``run_no`` and ``run_status``."""
    return log.select(
        F.row_number().over(Window.orderBy("run_id")).cast("bigint").alias("run_no"),
        *QUALITY_LOG.names,
        run_status(F.col("total_rows_dropped")).alias("run_status"),
    )


def get_recent_runs(log: DataFrame, limit: int = 4) -> DataFrame:
    """Return the latest ``limit`` runs, numbered from oldest to newest."""
    return run_history(log.orderBy(F.desc("run_id")).limit(limit))


def get_latest_run(log: DataFrame, now: datetime) -> DataFrame:
    """Return one row with ``total_runs`` and the latest run's counters and timestamp.

    If the log is empty, the counters default to zero and the timestamp to ``now``.
    """
    return log.agg(
        F.expr("count(*) AS total_runs"),
        *[
            F.expr(f"coalesce(max_by({name}, run_id), 0) AS {name}")
            for name in COUNTERS
        ],
        F.coalesce(F.max_by("run_timestamp", "run_id"), timestamp_literal(now)).alias(
            "run_timestamp"
        ),
    )


def get_issue_breakdown(log: DataFrame) -> DataFrame:
    """Return the row count for each drop reason that occurred in the latest run."""
    latest = log.orderBy(F.desc("run_id")).limit(1).withColumnsRenamed(ISSUE_LABELS)
    return latest.unpivot([], list(ISSUE_LABELS.values()), "issue", "row_count").where(
        "row_count > 0"
    )


def compute_drop_rate_drift(
    log: DataFrame, lookback_runs: int = 28, alert_ratio: float = 1.5
) -> DataFrame:
    """Compare each run's drop rate with the pooled rate of the previous ``lookback_runs`` runs.

    The alert uses exact integer arithmetic, so a rate equal to the threshold never triggers it.
    """
    baseline_window = Window.orderBy("run_id").rowsBetween(-lookback_runs, -1)
    ratio = Fraction(str(alert_ratio))
    counts = log.select(
        "run_id",
        F.col("total_rows_dropped").alias("dropped"),
        F.col("total_rows_input").alias("received"),
        F.sum("total_rows_dropped").over(baseline_window).alias("dropped_before"),
        F.sum("total_rows_input").over(baseline_window).alias("received_before"),
    )
    return counts.selectExpr(
        "run_id",
        "try_divide(dropped, received) AS drop_rate",
        "try_divide(dropped_before, received_before) AS baseline_rate",
        f"""IF(received > 0 AND received_before > 0,
               CAST(dropped AS DECIMAL(38, 0)) * received_before * {ratio.denominator}
                   > CAST(dropped_before AS DECIMAL(38, 0)) * received * {ratio.numerator},
               false) AS is_alert""",
    )


def deduplicate_summary_history(history: DataFrame) -> DataFrame:
    """Return the latest value and the number of ``attempts`` per run, scope and summary key."""
    return history.groupBy("run_id", "summary_scope", *SUMMARY_KEY).agg(
        F.expr("max(struct(run_timestamp, metric_value)).metric_value AS metric_value"),
        F.expr("count(*) AS attempts"),
    )


def find_restatements(history: DataFrame, tolerance: float = HALF_A_CENT) -> DataFrame:
    """Return days whose published revenue was changed, added or removed between consecutive runs.

    Days after the previous run's last published date count as new data, not restatements.
    """
    daily = deduplicate_summary_history(
        select_metric(history, DAILY_REVENUE).where(
            "summary_scope = 'cumulative' AND dimension = 'all'"
        )
    )
    run_pairs = (
        daily.groupBy("run_id")
        .agg(F.expr("max(summary_date) AS last_day"))
        .selectExpr(
            "run_id",
            "lag(run_id) OVER (ORDER BY run_id) AS previous_run_id",
            "lag(last_day) OVER (ORDER BY run_id) AS published_until",
        )
    )
    old = daily.selectExpr(
        "run_id AS previous_run_id", "summary_date", "metric_value AS old_value"
    )
    new = daily.selectExpr("run_id", "summary_date", "metric_value AS new_value")
    return (
        old.join(run_pairs, "previous_run_id")
        .unionByName(new.join(run_pairs, "run_id"), allowMissingColumns=True)
        .where("summary_date <= published_until")
        .groupBy("run_id", "summary_date", "previous_run_id")
        .agg(
            F.expr("max(old_value) AS old_value"), F.expr("max(new_value) AS new_value")
        )
        .where(f"coalesce(abs(new_value - old_value) > {tolerance}D, true)")
    )


def reconcile_history(history: DataFrame, tolerance: float = HALF_A_CENT) -> DataFrame:
    """Check whether each stored summary's daily, gender and category revenue totals agree."""
    totals = {
        "daily_total": DAILY_REVENUE,
        "gender_total": GENDER_REVENUE,
        "category_total": CATEGORY_REVENUE,
    }
    return (
        deduplicate_summary_history(history)
        .groupBy("run_id", "summary_scope")
        .agg(
            F.expr("count(*) AS cell_count"),
            F.expr("sum(attempts - 1) AS surplus_rows"),
            *[
                F.expr(f"sum(IF(metric = '{metric}', metric_value, 0)) AS {name}")
                for name, metric in totals.items()
            ],
        )
        .withColumn("is_balanced", F.greatest(*totals) - F.least(*totals) <= tolerance)
    )
