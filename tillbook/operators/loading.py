"""Table merge operations: insert-only loads and upserts by key."""

import json
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import (
    mark_possible_matches,
    prefilter_by_keys,
    split_possible_matches,
    stage_and_prefilter,
    should_split,
)
from tillbook.cluster.scratch import stage, stage_with_metrics
from tillbook.operators import cleaning
from tillbook.operators.batches import is_after
from tillbook.rules import DEFAULT_RULES, CleaningRules
from tillbook.schemas import SALES, NON_KEY_INPUT_FIELDS
from tillbook.sources.tables import Table

_KEY = ["transaction_id"]


def first_per_transaction(rows: DataFrame) -> DataFrame:
    """Return the row with the lowest ``src_seq`` for each transaction id."""
    return _deduplicate_transactions(rows, "min_by")


def get_latest_per_transaction(rows: DataFrame) -> DataFrame:
    """Return the row with the highest ``src_seq`` for each transaction id."""
    return _deduplicate_transactions(rows, "max_by")


def _deduplicate_transactions(rows: DataFrame, agg_func: str) -> DataFrame:
    # Partial aggregation reduces skewed placeholder ids, such as 0, before the shuffle.
    non_key_columns = ", ".join(
        f"`{name}`" for name in rows.columns if name not in _KEY
    )
    deduped = rows.groupBy(*_KEY).agg(
        F.expr(f"{agg_func}(struct({non_key_columns}), src_seq) AS chosen")
    )
    return deduped.selectExpr(*_KEY, "chosen.*")


def insert_unseen(sales: Table, rows: DataFrame, **metadata: Any) -> None:
    """Append the first clean row for each id that is not already stored under any date.

    Existing rows are never updated, so the insert is idempotent. ``rows`` is read multiple times.
    """
    sales.append(
        _deduplicate_new_rows(rows, prefilter_stored_ids(sales.read(), rows)),
        **metadata,
    )


def _deduplicate_new_rows(rows: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Return the first row for each id that is not in ``stored_ids``.

    For large batches, only rows whose id may be duplicated or already stored are shuffled by id.
    """
    if not should_split(rows):
        return first_per_transaction(rows).join(stored_ids, _KEY, "left_anti")
    conflicting_ids = stage(
        rows.groupBy(*_KEY)
        .count()
        .join(stored_ids.withColumn("is_stored", F.lit(True)), _KEY, "left")
        .where("count > 1 OR is_stored")
    )
    candidates, new_rows = split_possible_matches(
        mark_possible_matches(rows, conflicting_ids, _KEY)
    )
    existing_ids = conflicting_ids.where("is_stored").hint("merge")
    return new_rows.unionByName(
        first_per_transaction(candidates).join(existing_ids, _KEY, "left_anti")
    )


def insert_from_feed(
    sales: Table,
    raw: DataFrame,
    watermark: date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Insert valid feed rows newer than ``watermark``, with :func:`insert_unseen` semantics.

    Skips the duplicate detection shuffle, since no counters are collected and the first valid
    record for an id cannot be a duplicate. Only inserted rows are enriched.
    """
    stored_ids = prefilter_stored_ids(
        sales.read(), cleaning.select_transaction_ids(raw, rules)
    )
    deduped = first_per_transaction(
        cleaning.filter_valid_records(raw, rules).where(is_after(watermark))
    )
    sales.append(cleaning.enrich(deduped.join(stored_ids, _KEY, "left_anti"), rules))


def prefilter_stored_ids(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return a superset of the stored ids found in ``incoming``, to join to rows grouped by id."""
    # The other side is already partitioned by id, so a sort-merge join is cheap.
    return prefilter_by_keys(stored.select(*_KEY), incoming, _KEY).hint("merge")


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes``, which must be unique on ``keys``, into ``table``.

    New rows are appended, and only partitions containing a changed row are rewritten. If nothing
    changes, nothing is written. Returns each key with its ``change_type``: ``inserted``,
    ``updated`` if any of ``compare_columns`` (all columns by default) differ, or ``unchanged``.
    """
    current = table.read()
    columns = table.schema.names
    changes, candidates = stage_and_prefilter(current, changes.select(columns), keys)
    stored = candidates.select(
        *keys,
        F.struct(*columns).alias("stored"),
        table.partition_name().alias("stored_in"),
    )

    def has_changed(names: Sequence[str]) -> Column:
        return ~F.expr(" AND ".join(f"stored.{name} <=> {name}" for name in names))

    change_type = F.when(F.isnull("stored"), "inserted").otherwise(
        F.when(has_changed(compare_columns or columns), "updated").otherwise(
            "unchanged"
        )
    )
    classified, metrics = stage_with_metrics(
        changes.join(stored, list(keys), "left")
        .withColumns({"change_type": change_type, "is_news": has_changed(columns)})
        .drop("stored"),
        F.expr("count_if(is_news) AS news"),
        F.expr("to_json(collect_set(IF(is_news, stored_in, NULL))) AS partitions"),
    )
    changed_rows = classified.where("is_news")
    if partitions := json.loads(metrics["partitions"]):
        partition_rows = current.where(table.in_partitions(partitions))
        # There are usually few stale keys, in which case the join does not shuffle partition_rows.
        stale_keys = stage(changed_rows.where("stored_in IS NOT NULL").select(*keys))
        unchanged_rows = partition_rows.join(stale_keys, list(keys), "left_anti")
        table.replace_partitions(
            partitions, unchanged_rows.unionByName(changed_rows.select(columns))
        )
    elif metrics["news"]:
        table.append(changed_rows)
    return classified.select(*keys, "change_type")


def apply_corrections(sales: Table, clean: DataFrame) -> DataFrame:
    """Upsert the latest clean version of each sale.

    Returns each id in ``clean`` with its ``change_type``: ``inserted``, ``updated``, or
    ``unchanged`` if the input fields match the stored version.
    """
    latest = get_latest_per_transaction(clean.selectExpr("src_seq", *SALES.names))
    return upsert(sales, latest, _KEY, NON_KEY_INPUT_FIELDS)
