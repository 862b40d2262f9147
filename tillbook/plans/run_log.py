"""The audit log, which records each run exactly once.

A run id is only consumed when its audit row is written, so a retry gets the same id. The row also
stores an idempotency key, built from the run time and an input fingerprint, which lets a retry
detect that it has already been logged.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Row

from tillbook.functions.literals import create_dataframe
from tillbook.operators.batches import Tally, count_feed_drops
from tillbook.rules import DEFAULT_RULES, CleaningRules
from tillbook.schemas import STORED_QUALITY_LOG
from tillbook.session import run_concurrently
from tillbook.sources.store import Store


@dataclass(frozen=True)
class Run:
    """Run metadata: its ``kind``, ``time``, input ``tally`` and the ``last_logged`` audit row."""

    kind: str
    time: datetime
    tally: Tally
    last_logged: Row | None

    @property
    def id(self) -> int:
        """The id used for this run's writes. Does not apply if :attr:`is_logged` is true."""
        return get_next_run_id(self.last_logged)

    @property
    def key(self) -> str:
        """The idempotency key shared by all attempts of this run."""
        return f"{self.kind}/{self.time.isoformat()}/{self.tally.fingerprint}"

    @property
    def is_logged(self) -> bool:
        """Whether an earlier attempt already wrote the audit row."""
        return self.last_logged is not None and self.last_logged.run_key == self.key


def get_next_run_id(last_run: Row | None) -> int:
    """Return the id following that of the last logged run, or 1 if there is none."""
    return last_run.run_id + 1 if last_run else 1


def get_logged_tally(audit_row: Row) -> Tally:
    """Reconstruct a logged run's input tally from its audit row."""
    checksum = int(audit_row.run_key.rpartition("/")[2])
    return Tally.from_measures(audit_row.asDict() | {"checksum": checksum})


def log_run(store: Store, run: Run, **run_metrics: Any) -> Row:
    """Append the run's audit row if it is missing, refresh the CSV export and return the row."""
    audit_row = run.last_logged
    if not run.is_logged:
        values = (
            dict.fromkeys(STORED_QUALITY_LOG.names) | run.tally.counters | run_metrics
        )
        values.update(
            run_id=run.id, run_key=run.key, run_timestamp=run.time.replace(tzinfo=None)
        )
        store.quality_log.append(
            create_dataframe(store.spark, STORED_QUALITY_LOG, values)
        )
        audit_row = Row(**values)
    store.export_quality_log()
    return audit_row


def audit_feed(
    raw_df: DataFrame,
    store: Store,
    run_time: datetime,
    rules: CleaningRules = DEFAULT_RULES,
) -> Row:
    """Log a feed's dropped-row counts as a run without loading it. Retries are idempotent."""
    tally, last_run = run_concurrently(
        store.spark, lambda: count_feed_drops(raw_df, rules), store.last_run
    )
    return log_run(store, Run("audit", run_time, tally, last_run))
