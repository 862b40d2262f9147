"""Maintenance jobs that, unlike loads, rewrite stored sales. Run them between loads."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.scratch import scratch_scope
from tillbook.functions.labels import age_group, concat_matching_names
from tillbook.operators.cleaning import clean_with_report, build_range_checks
from tillbook.operators.loading import apply_corrections, upsert
from tillbook.plans.summaries import publish_summary, summary_is_current
from tillbook.rules import DEFAULT_RULES, CleaningRules
from tillbook.session import current_time
from tillbook.sources.store import Store

log = logging.getLogger(__name__)


def run_corrections(
    raw_df: DataFrame,
    store: Store,
    run_time: datetime | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> dict[str, int]:
    """Update stored sales to their latest version in the feed and refresh the summary.

    Returns the number of sales per change type. The checkpoint, audit log and history are not
    modified. An interrupted run is safe to retry.
    """
    with scratch_scope(store.spark):
        changes = apply_corrections(store.sales, clean_with_report(raw_df, rules).rows)
        counts = dict(changes.groupBy("change_type").count().collect())
    publish_summary(store, run_time or current_time())
    log.info("Corrected %s: %s", store.root, counts)
    return counts


def revalidate_sales(
    store: Store, rules: CleaningRules, run_time: datetime | None = None
) -> None:
    """Apply new range checks and age bands to the stored sales and refresh the summary.

    Out-of-range sales are moved unchanged to ``quarantined_sales``. They are written there before
    being deleted from the sales table, so an interrupted job can be retried without data loss. Only
    the affected month partitions are rewritten.
    """
    failed_fields = concat_matching_names(
        {name: ~is_valid for name, is_valid in build_range_checks(rules).items()}
    )
    new_age_group = age_group(F.col("age"), rules.age_bands)
    partition_col = store.sales.partition_name()
    checked_df = store.sales.read().withColumn("failed_fields", failed_fields)
    affected_df = checked_df.where(
        (F.col("failed_fields") != "") | (F.col("age_group") != new_age_group)
    )
    if partitions := sorted(
        name for (name,) in affected_df.select(partition_col).distinct().collect()
    ):
        checked_df = checked_df.where(partition_col.isin(partitions))
        with scratch_scope(store.spark):
            upsert(
                store.quarantined_sales,
                checked_df.where("failed_fields <> ''"),
                ["transaction_id"],
            )
        valid_df = checked_df.where("failed_fields = ''").withColumn(
            "age_group", new_age_group
        )
        store.sales.replace_partitions(partitions, valid_df)
    publish_summary(store, run_time or current_time())
    log.info("Revalidated %s: %d month(s) rewritten", store.root, len(partitions))


def compact_store(store: Store, max_writes: int = 1) -> list[str]:
    """Compact the small files from repeated runs and return the rewritten month partitions.

    The data is unchanged, so an up-to-date summary stays up to date.
    """
    summary_was_current = summary_is_current(store)
    partitions = store.sales.compact(max_writes)
    if partitions and summary_was_current:
        store.summary.replace(
            store.summary.read(), sales_version=store.sales.manifest().version
        )
    store.quality_log.compact(max_writes)
    log.info("Compacted %d month(s) of %s", len(partitions), store.root)
    return partitions
