"""Incremental load: clean a feed, insert new sales, summarise, audit and advance the checkpoint.

Once a summary exists, a run reads only its input and the ids of previously stored sales. Runs are
idempotent and can be retried with the same input after a failure at any step:

* Inserted sales are committed with the run key and run time. A retry without an explicit run time
  reuses that of the incomplete run, and existing ids are always skipped.
* The summary tracks which sales it covers. The exports and the run's history partition are
  overwritten.
* If the audit row already exists, the retry only needs to save the checkpoint.
"""

import json
import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, time
from functools import partial
from time import monotonic
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.cluster.scratch import scratch_scope, stage, stage_with_metrics
from tillbook.functions.literals import date_literal
from tillbook.operators import cleaning
from tillbook.operators.batches import (
    Batch,
    is_after,
    prepare_batch,
    count_feed_drops,
    tally_growth,
)
from tillbook.operators.loading import insert_unseen
from tillbook.operators.summary import summarise
from tillbook.plans.report import write_report
from tillbook.plans.run_log import Run, log_run, get_logged_tally
from tillbook.plans.summaries import (
    append_history,
    merge_new_sales_into_summary,
    get_stored_totals,
)
from tillbook.rules import DEFAULT_RULES, CleaningRules
from tillbook.schemas import SUMMARY
from tillbook.session import current_time, run_concurrently
from tillbook.sources.csv_feed import CsvDelivery, read_delivery
from tillbook.sources.csv_lines import Scan, scan_files
from tillbook.sources.store import Store

log = logging.getLogger(__name__)

# Builds a batch from the high-water mark and the last audit row.
_BatchSource = Callable[[date | None, Row | None], Batch]
# Called with the step name after each write step completes.
ProgressCallback = Callable[[str], None]


class NothingToLoadError(ValueError):
    """The input is empty or has no valid records after cleaning. Nothing was written."""


def _log_step(step: str) -> None:
    log.debug("Wrote the %s", step)


def run_load(
    raw_df: DataFrame,
    store: Store,
    run_time: datetime | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    backfill: bool = False,
    with_report: bool = True,
    file_checks: DataFrame | None = None,
    on_written: ProgressCallback = _log_step,
) -> Row:
    """Load the sales in ``raw_df`` that are newer than the checkpoint and return the audit row.

    With ``backfill``, sales of any date are eligible. A run with no new sales writes only its audit
    row and, if provided, the ``file_checks`` for the source files. ``on_written`` is called after
    each of the ``sales``, ``summary``, ``history``, ``audit`` and ``checkpoint`` steps.
    Errors are logged and re-raised, except report errors, which are only logged.
    """

    def build_batch(high_water_mark: date | None, _: Row | None) -> Batch:
        return prepare_batch(raw_df, None if backfill else high_water_mark, rules)

    kind = "backfill" if backfill else "load"
    audit_row = _execute_and_log_run(
        store, kind, run_time, build_batch, file_checks, on_written
    )
    if with_report and audit_row.batch_rows:
        try:
            write_report(store, audit_row.run_timestamp)
        except Exception:
            log.warning(
                "The sales are loaded, but the report was not refreshed", exc_info=True
            )
    return audit_row


def load_csv(
    path: str,
    store: Store,
    run_time: datetime | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    scan: Scan = scan_files,
    **run_options: Any,
) -> Row:
    """Call :func:`run_load` on the CSV files at ``path``, recording and skipping rejected files."""
    with scratch_scope(store.spark):
        delivery = read_delivery(store.spark, path, rules.missing_markers, scan)
        return load_delivery(delivery, store, run_time, rules, **run_options)


def load_delivery(
    delivery: CsvDelivery, store: Store, *args: Any, **kwargs: Any
) -> Row:
    """Call :func:`run_load` on files that have already been validated."""
    return run_load(
        delivery.as_feed(), store, *args, file_checks=delivery.checks, **kwargs
    )


def load_each_delivery(
    raw_df: DataFrame,
    store: Store,
    run_at: time = time(8),
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Run one load per ``received_on`` date, over all records received on or before that date.

    Each run reads its state only from the store: its counters are those of the last audit row plus
    the records received since. An interrupted series therefore resumes from its last logged run.
    Dates with nothing to load are skipped without any writes, and later dates still run.
    """
    cleaning.require_columns(raw_df, ["received_on"])
    with scratch_scope(store.spark):
        # Parquet page skipping works on dates, but not on timestamps without a time zone.
        typed_df, metrics = stage_with_metrics(
            cleaning.cast_fields(raw_df, rules).withColumn(
                "_sale_day", F.to_date("sale_ts")
            ),
            F.expr("to_json(collect_set(array(received_on))) AS days"),
        )
        delivery_dates = sorted(
            date.fromisoformat(day) for (day,) in json.loads(metrics["days"])
        )
        dates_by_run_time = {
            datetime.combine(day, run_at): day for day in delivery_dates
        }

        def get_delivery_date(audit_row: Row | None) -> date | None:
            return (
                dates_by_run_time.get(audit_row.run_timestamp)
                if audit_row and audit_row.run_key
                else None
            )

        def get_records_as_of(day: date, sold_since: date | None = None) -> DataFrame:
            records = typed_df.where(F.col("received_on") <= date_literal(day))
            if sold_since:
                records = records.where(F.col("_sale_day") >= date_literal(sold_since))
            return records.drop("_sale_day")

        def build_batch(
            day: date, high_water_mark: date | None, last_run: Row | None
        ) -> Batch:
            received_df = get_records_as_of(day)
            if not (last_delivery_date := get_delivery_date(last_run)):
                return prepare_batch(received_df, high_water_mark, rules)
            is_new = F.col("received_on") > date_literal(last_delivery_date)
            # Duplicates share a timestamp, so each side of the high-water mark is counted
            # separately. The batch's tally includes a few records the last run already counted.
            recent_df = get_records_as_of(day, sold_since=high_water_mark).where(
                is_after(high_water_mark)
            )
            late_df = received_df.where(~is_after(high_water_mark).eqNullSafe(True))
            batch, overlap_tally, late_delta = run_concurrently(
                store.spark,
                lambda: prepare_batch(recent_df, high_water_mark, rules),
                lambda: count_feed_drops(recent_df.where(~is_new), rules),
                lambda: tally_growth(
                    late_df.where(is_new), late_df.where(~is_new), rules
                ),
            )
            tally_delta = batch.tally - overlap_tally + late_delta
            return replace(batch, tally=get_logged_tally(last_run) + tally_delta)

        resume_date = get_delivery_date(store.last_run()) or date.min
        for run_time, day in dates_by_run_time.items():
            if day >= resume_date:
                with suppress(NothingToLoadError):
                    _execute_and_log_run(
                        store, "load", run_time, partial(build_batch, day)
                    )


def _execute_and_log_run(
    store: Store,
    kind: str,
    run_time: datetime | None,
    build_batch: _BatchSource,
    file_checks: DataFrame | None = None,
    on_written: ProgressCallback = _log_step,
) -> Row:
    start_time = monotonic()
    log.info("Run started on %s", store.root)
    try:
        with scratch_scope(store.spark):
            high_water_mark, last_run = run_concurrently(
                store.spark, store.high_water_mark, store.last_run
            )
            batch = build_batch(high_water_mark, last_run)
            run = Run(kind, run_time or current_time(), batch.tally, last_run)
            run = run if run_time else _resolve_run(store, run)
            audit_row = _run(
                store, run, batch, high_water_mark, file_checks, on_written
            )
    except Exception as error:
        log.error("Run on %s failed: %s", store.root, error)
        raise
    log.info(
        "Run %d finished in %.1f s: %d read, %d dropped, %d new, %d inserted, checkpoint at %s",
        audit_row.run_id,
        monotonic() - start_time,
        audit_row.total_rows_input,
        audit_row.total_rows_dropped,
        audit_row.batch_rows,
        audit_row.rows_inserted,
        audit_row.high_water_mark,
    )
    return audit_row


def _resolve_run(store: Store, run: Run) -> Run:
    """Return the incomplete previous attempt for the same input, or ``run`` if there is none."""
    metadata = store.sales.manifest().notes
    if (
        "run_time" not in metadata
        or store.checkpoint.manifest().notes.get("run") == metadata["run"]
    ):
        return run
    attempt = replace(run, time=datetime.fromisoformat(metadata["run_time"]))
    is_latest = attempt.is_logged or attempt.id == metadata["run_id"]
    return attempt if attempt.key == metadata["run"] and is_latest else run


def _run(
    store: Store,
    run: Run,
    batch: Batch,
    high_water_mark: date | None,
    file_checks: DataFrame | None,
    on_written: ProgressCallback,
) -> Row:
    if not batch.tally.counters["total_rows_input"]:
        raise NothingToLoadError("The input has no records")
    if not batch.tally.counters["rows_output_clean"]:
        raise NothingToLoadError("No record survived cleaning")

    rows_inserted = 0
    if not run.is_logged:
        rows_inserted, _ = run_concurrently(
            store.spark,
            lambda: _write_batch(store, run, batch, on_written) if batch.size else 0,
            lambda: _record_file_checks(store, run, file_checks),
        )
    stored_rows, stored_revenue = get_stored_totals(store)
    audit_row = log_run(
        store,
        run,
        batch_rows=batch.size,
        rows_inserted=rows_inserted,
        high_water_mark=max(
            filter(None, [high_water_mark, batch.latest_day]), default=None
        ),
        stored_rows=stored_rows,
        stored_revenue=stored_revenue,
    )
    on_written("audit")

    if audit_row.batch_rows:
        store.save_high_water_mark(audit_row.high_water_mark, run=run.key)
        on_written("checkpoint")
    return audit_row


def _record_file_checks(store: Store, run: Run, file_checks: DataFrame | None) -> None:
    if file_checks is not None:
        run_checks = file_checks.withColumn("run_id", F.lit(run.id))
        store.file_checks.replace_partitions([f"run_id={run.id}"], run_checks)


def _write_batch(
    store: Store, run: Run, batch: Batch, on_written: ProgressCallback
) -> int:
    """Write sales, summary and history ahead of the audit row; return the inserted row count."""
    rows_inserted, batch_summary = run_concurrently(
        store.spark,
        lambda: _insert_idempotently(store, run, batch),
        lambda: stage(summarise(batch.rows, run.time).select(*SUMMARY.names)),
    )
    on_written("sales")
    merge_new_sales_into_summary(store, run.time)
    on_written("summary")
    run_concurrently(
        store.spark,
        lambda: append_history(store, run.id, batch_summary),
        store.export_summary,
    )
    on_written("history")
    return rows_inserted


def _insert_idempotently(store: Store, run: Run, batch: Batch) -> int:
    """Insert the batch unless an earlier attempt committed it; return the inserted row count."""
    run_metadata = {"run": run.key, "run_id": run.id, "run_time": run.time.isoformat()}
    if not run_metadata.items() <= store.sales.manifest().notes.items():
        insert_unseen(
            store.sales, batch.rows, rows_inserted=F.count("*"), **run_metadata
        )
    return store.sales.manifest().notes["rows_inserted"]
