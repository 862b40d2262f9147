"""Structured Streaming jobs that ingest raw records and CSV files.

The deduplication state of these jobs (every id or record seen so far) is unbounded, so it is stored
in Parquet tables rather than in Spark's state store. The files are sorted by id, so each
micro-batch reads only the id ranges it contains.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType

from tillbook.cluster.joins import prefilter_by_keys, estimate_num_partitions
from tillbook.operators import cleaning
from tillbook.operators.feed_audit import audit_files
from tillbook.operators.loading import insert_from_feed
from tillbook.plans.summaries import merge_new_sales_into_summary, publish_summary
from tillbook.rules import DEFAULT_RULES, CleaningRules
from tillbook.schemas import (
    COUNTERS,
    COUNTER_TYPES,
    TYPED_FIELDS,
    TYPED_RECORD,
    table_schema,
)
from tillbook.session import current_time
from tillbook.sources.csv_feed import CsvDelivery
from tillbook.sources.csv_lines import number_lines
from tillbook.sources.store import Store
from tillbook.sources.tables import Table
from tillbook.streaming.batches import start_foreach_batch


def delivery_counters(store: Store) -> Table:
    """Return the table of running drop counters, with one row per delivery."""
    schema = table_schema(received_on=DateType(), **COUNTER_TYPES)
    return Table(store.spark, f"{store.root}/delivery_counters", schema)


def file_audit(store: Store) -> Table:
    """Return the audit table with the status and drop counters of each received CSV file."""
    schema = table_schema(file_name=StringType(), status=StringType(), **COUNTER_TYPES)
    return Table(store.spark, f"{store.root}/file_audit", schema)


def _get_seen_records_table(store: Store) -> Table:
    schema = table_schema(TYPED_RECORD, received_on=DateType())
    return Table(
        store.spark, f"{store.root}/seen_records", schema, sort_by=["transaction_id"]
    )


def start_load(
    records: DataFrame,
    store: Store,
    progress: str,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that inserts the first clean record of each new id into the sales table."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        insert_from_feed(store.sales, batch_df, rules=rules)

    return start_foreach_batch(records, process_batch, progress, interval)


def start_load_with_summary(
    records: DataFrame,
    store: Store,
    progress: str,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
    clock: Callable[[], datetime] = current_time,
) -> StreamingQuery:
    """Like :func:`start_load`, but also merge new sales into the summary after each micro-batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        insert_from_feed(store.sales, batch_df, rules=rules)
        merge_new_sales_into_summary(store, clock())

    return start_foreach_batch(records, process_batch, progress, interval)


def start_delivery_counters(
    records: DataFrame,
    store: Store,
    progress: str,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the table from :func:`delivery_counters`.

    A record identical to any earlier record counts as a duplicate. Updates are idempotent: the
    counters are committed with the batch id and the seen-records table version they cover, so a
    retried micro-batch is counted only once.
    """
    seen_table = _get_seen_records_table(store)
    counters_table = delivery_counters(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_metadata = counters_table.manifest().notes
        if commit_metadata.get("batch") == [progress, batch_id]:
            return
        seen_table.append(_find_unseen_records(batch_df, seen_table.read(), rules))
        new_records_df = seen_table.added_since(commit_metadata.get("seen_version", 0))
        flagged_df = new_records_df.withColumn(
            "_drop_reason", cleaning.drop_reason(rules)
        )
        totals_df = (
            counters_table.read()
            .unionByName(
                cleaning.group_by_delivery(batch_df, flagged_df).agg(
                    *cleaning.build_drop_counters()
                )
            )
            .groupBy("received_on")
            .agg(*[F.expr(f"sum({name}) AS {name}") for name in COUNTERS])
        )
        counters_table.replace(
            totals_df,
            batch=[progress, batch_id],
            seen_version=seen_table.manifest().version,
        )

    return start_foreach_batch(records, process_batch, progress, interval)


def _find_unseen_records(
    raw_df: DataFrame, seen_df: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return the distinct typed records not in ``seen_df``, each with its first delivery date.

    This runs in the Spark session of the micro-batch ``raw_df``. The stream has its own cloned
    session, so the shuffle partition count can be set per batch without affecting other jobs.
    """
    raw_df.sparkSession.conf.set(
        "spark.sql.shuffle.partitions", estimate_num_partitions(seen_df, raw_df.count())
    )
    filtered_seen_df = prefilter_by_keys(
        seen_df, cleaning.select_transaction_ids(raw_df, rules), ["transaction_id"]
    )
    return (
        cleaning.cast_fields(raw_df, rules)
        .unionByName(
            filtered_seen_df.withColumn("_seen", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*TYPED_FIELDS)
        .agg(
            F.expr("min_by(received_on, src_seq) AS received_on"),
            F.expr("max(_seen) AS _seen"),
        )
        .where("_seen IS NULL")
    )


def start_file_audit(
    scanned: DataFrame,
    store: Store,
    progress: str,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
    *,
    load: bool = False,
) -> StreamingQuery:
    """Start a query that audits each file in a stream from ``csv_lines.scan_files``.

    One row per file is appended to the table from :func:`file_audit`. If ``load`` is
    true, new sales from the accepted files are inserted and summarised first.
    """
    audit_table = file_audit(store)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        delivery = CsvDelivery.from_lines(number_lines(batch_df), rules.missing_markers)
        if load and delivery.accepted_files:
            insert_from_feed(store.sales, delivery.as_feed(), rules=rules)
            publish_summary(store, current_time())
        audit_table.append(
            audit_files(delivery, rules).join(
                audit_table.read(), "file_name", "left_anti"
            )
        )

    return start_foreach_batch(scanned, process_batch, progress, interval)
