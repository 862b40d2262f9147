"""Incremental batch preparation: a feed's new clean rows and metrics for the whole feed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.cluster.joins import (
    split_possible_matches,
    stage_and_prefilter,
    should_split,
)
from tillbook.cluster.scratch import stage
from tillbook.operators import cleaning
from tillbook.rules import DEFAULT_RULES, CleaningRules
from tillbook.schemas import COUNTERS, SALES, TYPED_FIELDS


@dataclass(frozen=True)
class Tally:
    """A feed's drop ``counters`` and an order-independent ``checksum`` of its clean records."""

    counters: dict[str, int]
    checksum: int

    @staticmethod
    def measures() -> list[Column]:
        """Return the counter and checksum aggregate expressions over classified records."""
        clean_hash = f"IF(_drop_reason IS NULL, xxhash64({', '.join(TYPED_FIELDS)}), 0)"
        return [
            *cleaning.build_drop_counters(),
            F.expr(f"coalesce(bit_xor({clean_hash}), 0) checksum"),
        ]

    @classmethod
    def from_measures(cls, metrics: Mapping[str, Any]) -> "Tally":
        """Build a tally from the evaluated :meth:`measures`."""
        return cls({name: metrics[name] for name in COUNTERS}, metrics["checksum"])

    @property
    def fingerprint(self) -> str:
        """A feed identifier made of the input row count and the checksum."""
        return f"{self.counters['total_rows_input']}/{self.checksum}"

    def __add__(self, other: "Tally") -> "Tally":
        counters = {
            name: self.counters[name] + other.counters[name] for name in COUNTERS
        }
        return Tally(counters, self.checksum ^ other.checksum)

    def __sub__(self, part: "Tally") -> "Tally":
        counters = {
            name: self.counters[name] - part.counters[name] for name in COUNTERS
        }
        return Tally(counters, self.checksum ^ part.checksum)


@dataclass(frozen=True)
class Batch:
    """A feed's clean ``rows`` after the watermark, and the whole feed's ``tally``."""

    rows: DataFrame
    size: int
    latest_day: date | None
    tally: Tally


def is_after(watermark: date | None) -> Column:
    """Return a predicate for sales strictly after 00:00 on ``watermark``; always true if None."""
    return F.expr(
        f"sale_ts > TIMESTAMP_NTZ '{watermark.isoformat()}'" if watermark else "true"
    )


def count_feed_drops(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Tally:
    """Count the records that cleaning would drop from a feed."""
    return Tally.from_measures(
        cleaning.classify_records(raw, rules).agg(*Tally.measures()).first()
    )


def tally_growth(
    incoming: DataFrame, existing: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> Tally:
    """Compute the tally delta from appending ``incoming`` typed records to ``existing`` ones.

    Both inputs are read once. Existing records are shuffled only if they may share a transaction
    id with an incoming record.
    """
    incoming, candidates = stage_and_prefilter(existing, incoming, ["transaction_id"])
    reason = F.when(F.col("_is_known"), cleaning.DUPLICATE).otherwise(
        cleaning.drop_reason(rules)
    )
    records = (
        candidates.withColumn("_is_new", F.lit(False))
        .unionByName(incoming.withColumn("_is_new", F.lit(True)))
        .groupBy(
            *[f"`{name}`" for name in incoming.drop("src_seq", "received_on").columns]
        )
        .agg(
            F.expr("count_if(_is_new) AS _copies"),
            F.expr("NOT every(_is_new) AS _is_known"),
        )
        .withColumn("_drop_reason", reason)
    )
    return Tally.from_measures(records.agg(*Tally.measures()).first())


def prepare_batch(
    raw: DataFrame, watermark: date | None, rules: CleaningRules = DEFAULT_RULES
) -> Batch:
    """Clean the feed in one write that counts every record but stages only the new ones.

    Metrics are collected in the write tasks, whose results Spark counts once even if retried.
    """
    is_new = F.expr("_drop_reason IS NULL") & is_after(watermark)
    observation = Observation()
    records = _classify_records(raw, rules).observe(
        observation,
        *Tally.measures(),
        F.count_if(is_new).alias("size"),
        F.max(F.when(is_new, F.to_date("sale_ts"))).cast("string").alias("latest_day"),
    )
    new_rows = cleaning.select_clean_rows(records.where(is_new), rules)
    rows = stage(new_rows.selectExpr("src_seq", *SALES.names))
    metrics = observation.get
    latest_day = date.fromisoformat(metrics["latest_day"]) if metrics["size"] else None
    return Batch(rows, metrics["size"], latest_day, Tally.from_measures(metrics))


def _classify_records(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Like :func:`cleaning.classify_records`, but large feeds shuffle only possible duplicates."""
    if not should_split(raw):
        return cleaning.classify_records(raw, rules)
    candidates, unique_raw = split_possible_matches(
        cleaning.flag_possible_duplicates(cleaning.as_feed(raw), rules)
    )
    classification_cols = {
        "_copies": F.lit(1),
        "_drop_reason": cleaning.drop_reason(rules),
    }
    unique_df = cleaning.cast_fields(unique_raw, rules).withColumns(classification_cols)
    # groupBy normalises -0.0 to 0.0; adding zero does the same for these ungrouped rows.
    double_cols = [
        name
        for name, dtype in unique_df.dtypes
        if dtype == "double" and name in TYPED_FIELDS
    ]
    unique_df = unique_df.withColumns({name: F.col(name) + 0.0 for name in double_cols})
    return unique_df.unionByName(cleaning.classify_records(candidates, rules))
