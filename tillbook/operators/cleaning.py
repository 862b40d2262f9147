"""Casting, deduplication, validation and enrichment of raw sales records.

A feed has the nine sales fields, as strings or typed, under their CSV headers or field names. It
may also have ``src_seq`` (source order) and ``received_on`` (delivery date). Any extra column is
part of the record: it is preserved, and records that differ in it are not duplicates. Names that
begin with an underscore are reserved for internal columns.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.cluster.joins import mark_possible_matches
from tillbook.functions.labels import age_group, tidy_label
from tillbook.functions.parsing import (
    missing_to_null,
    parse_id,
    parse_number,
    parse_timestamp,
)
from tillbook.rules import DEFAULT_RULES, MISSING_MARKERS, CleaningRules
from tillbook.schemas import COUNTERS, CSV_HEADERS, RAW_FIELDS, RAW_SALES, TYPED_FIELDS

TEXT_FIELDS = ("customer_id", "gender", "product_category")

DUPLICATE = "duplicate"
NULL_REQUIRED = "null_required"
BUSINESS_RULE = "business_rule"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")


@dataclass(frozen=True)
class CleanedSales:
    """The clean ``rows`` of a feed, and its ``report``: one row of the seven drop counters."""

    rows: DataFrame
    report: DataFrame


def clean_with_report(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> CleanedSales:
    """Cast the feed, drop duplicate, incomplete and out-of-range records, and report the counts.

    Because casting comes first, ``2`` and ``2.0`` are the same quantity, and an unparseable value
    counts as missing. Deduplication keeps the earliest record.
    """
    records = classify_records(raw, rules)
    return CleanedSales(
        select_clean_rows(records, rules), records.agg(*build_drop_counters())
    )


def clean_raw_first(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop duplicate and incomplete records on their raw values, then cast, validate and enrich.

    The transaction id is left as received. Any stated total is accepted, since it is recomputed.
    """
    feed = as_feed(raw)
    dtypes = dict(feed.dtypes)
    normalised = feed.withColumns(
        {f: _nullify_missing(f, dtypes[f], rules) for f in RAW_FIELDS}
    )
    deduped = first_copies(normalised.dropna(subset=RAW_FIELDS)).drop("_copies")
    typed = cast_fields(deduped.withColumn("_id", F.col("transaction_id")), rules)
    valid_df = typed.where(
        F.col("sale_ts").isNotNull() & reduce(and_, build_range_checks(rules).values())
    )
    sales = enrich(valid_df, rules).withColumn("transaction_id", F.col("_id"))
    return sales.drop("_id", "sale_month", "sale_year")


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``required`` columns that are missing."""
    if missing := [name for name in required if name not in rows.columns]:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


def as_feed(raw: DataFrame) -> DataFrame:
    """Rename columns to the standard field names and add ``src_seq`` in scan order if missing."""
    if renames := {
        name: CSV_HEADERS[name] for name in raw.columns if name in CSV_HEADERS
    }:
        raw = raw.withColumnsRenamed(renames)
    if "sale_date" not in raw.columns:
        raw = raw.withColumnRenamed("sale_ts", "sale_date")
    require_columns(raw, RAW_FIELDS)
    if "src_seq" in raw.columns:
        return raw
    return raw.select(F.monotonically_increasing_id().alias("src_seq"), "*")


def extra_columns(feed: DataFrame) -> list[str]:
    """Return the SQL-quoted names of columns that are neither sales fields nor source metadata."""
    return [f"`{name}`" for name in feed.columns if name not in RAW_SALES.names]


def parse_field(field: str, text: Column, rules: CleaningRules) -> Column:
    """Parse ``text`` into the field's type, returning null if it is missing or unparseable."""
    if field in TEXT_FIELDS:
        return missing_to_null(text, rules.missing_markers)
    # Standard missing-value markers never parse, but custom ones such as -999 can.
    if custom_markers := [m for m in rules.missing_markers if m not in MISSING_MARKERS]:
        text = missing_to_null(text, custom_markers)
    if field == "transaction_id":
        return parse_id(text)
    if field == "sale_date":
        return parse_timestamp(text, rules.date_formats)
    return parse_number(text)


def parse_transaction_id(
    feed: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Parse the transaction id as a number, for passes that do not need the other fields."""
    return _cast_field("transaction_id", dict(feed.dtypes)["transaction_id"], rules)


def select_transaction_ids(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Select only the typed ``transaction_id`` of every record."""
    feed = as_feed(raw)
    return feed.select(parse_transaction_id(feed, rules).alias("transaction_id"))


def flag_possible_duplicates(
    feed: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``_may_match``, true for every record with a repeated id and for a few false positives.

    Only the ids are shuffled.
    """
    # Treating unparseable ids as 0 can cause false positives, but never false negatives.
    keyed = feed.withColumn("_id", F.zeroifnull(parse_transaction_id(feed, rules)))
    duplicate_ids = keyed.groupBy("_id").count().where("count > 1")
    return mark_possible_matches(keyed, duplicate_ids, ["_id"]).drop("_id")


def with_typed_record(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    fields: Sequence[str] = RAW_FIELDS,
) -> DataFrame:
    """Add ``_record``, a struct of the typed ``fields``, alongside the feed's raw values."""
    feed = as_feed(raw)
    dtypes = dict(feed.dtypes)
    record = _build_typed_record(
        tuple((field, dtypes[field]) for field in fields), rules
    )
    # explode blocks predicate pushdown. With a plain projection, each filter would reparse the text.
    return feed.withColumn("_record", F.explode(F.array(record)))


def cast_fields(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    fields: Sequence[str] = RAW_FIELDS,
) -> DataFrame:
    """Cast ``fields`` (all nine by default) and drop the other sales fields."""
    typed = with_typed_record(raw, rules, fields).drop(*RAW_FIELDS)
    return typed.selectExpr("* EXCEPT (_record)", "_record.*")


def first_copies(records: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest and adding the occurrence count as ``_copies``.

    Nulls compare equal. Map-side aggregation keeps heavily duplicated records cheap to shuffle.
    """
    metadata_exprs = {
        "src_seq": "min(src_seq)",
        "received_on": "min_by(received_on, src_seq)",
    }
    dedup_cols = [f"`{name}`" for name in records.columns if name not in metadata_exprs]
    metadata_aggs = [
        F.expr(f"{metadata_exprs[name]} AS {name}")
        for name in records.columns
        if name in metadata_exprs
    ]
    return records.groupBy(*dedup_cols).agg(
        *metadata_aggs, F.expr("count(*) AS _copies")
    )


def build_range_checks(rules: CleaningRules) -> dict[str, Column]:
    """Build an in-range predicate for each typed field that has configured limits."""
    return {
        name: F.col(name).between(lim.low, lim.high)
        for name, lim in rules.limits.items()
    }


@cache
def drop_reason(rules: CleaningRules) -> Column:
    """Return the reason a typed record is invalid, or null if it is valid."""
    incomplete = F.expr(" OR ".join(f"{field} IS NULL" for field in TYPED_FIELDS))
    in_range = reduce(and_, build_range_checks(rules).values())
    return F.when(incomplete, NULL_REQUIRED).when(~in_range, BUSINESS_RULE)


def filter_valid_records(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the complete, in-range typed records, including duplicates. Requires no shuffle."""
    return cast_fields(raw, rules).where(drop_reason(rules).isNull())


def classify_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return each distinct typed record with its ``_copies`` and ``_drop_reason``."""
    return first_copies(cast_fields(raw, rules)).withColumn(
        "_drop_reason", drop_reason(rules)
    )


def select_clean_rows(
    classified: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Select the valid rows from :func:`classify_records` and enrich them for the sales table."""
    return enrich(
        classified.where("_drop_reason IS NULL").drop("_copies", "_drop_reason"), rules
    )


def build_drop_counters() -> list[Column]:
    """Build the seven drop counters as aggregates over the output of :func:`classify_records`.

    A dropped row is attributed to the first stage that it fails. The type conversion stage never
    drops rows, because unparseable values are already null when missing values are counted.
    """
    input_count = "coalesce(sum(_copies), 0)"
    incomplete = f"count_if(_drop_reason = '{NULL_REQUIRED}')"
    out_of_range = f"count_if(_drop_reason = '{BUSINESS_RULE}')"
    clean = "count_if(_drop_reason IS NULL)"
    dropped = f"{input_count} - {clean}"
    duplicates = f"{dropped} - {incomplete} - {out_of_range}"
    exprs = (input_count, duplicates, incomplete, "0L", out_of_range, clean, dropped)
    return [
        F.expr(f"{expr} AS {name}") for name, expr in zip(COUNTERS, exprs, strict=True)
    ]


def group_by_delivery(feed: DataFrame, first_seen: DataFrame) -> GroupedData:
    """Group records by ``received_on`` for aggregation with :func:`build_drop_counters`.

    ``first_seen`` holds the classified records that are new in ``feed``. All other feed rows count
    as duplicates.
    """
    rows = feed.selectExpr(
        "received_on", "1L AS _copies", f"'{DUPLICATE}' AS _drop_reason"
    )
    classified = first_seen.withColumn("_copies", F.lit(0))
    return rows.unionByName(classified, allowMissingColumns=True).groupBy("received_on")


def enrich(valid_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Recompute the total, normalise the labels and add the age band, month and year."""
    return valid_df.withColumns(_derived_columns(rules))


@cache
def _derived_columns(rules: CleaningRules) -> dict[str, Column]:
    return {
        "gender": tidy_label(F.col("gender")),
        "product_category": tidy_label(F.col("product_category")),
        "total_amount": F.expr("quantity * price_per_unit"),
        "age_group": age_group(F.col("age"), rules.age_bands),
        "sale_month": F.month("sale_ts"),
        "sale_year": F.year("sale_ts"),
    }


@cache
def _build_typed_record(
    field_types: tuple[tuple[str, str], ...], rules: CleaningRules
) -> Column:
    aliases = dict(zip(RAW_FIELDS, TYPED_FIELDS, strict=True))
    return F.struct(
        *[
            _cast_field(field, dtype, rules).alias(aliases[field])
            for field, dtype in field_types
        ]
    )


@cache
def _cast_field(field: str, data_type: str, rules: CleaningRules) -> Column:
    """Cast a field to its target type without reparsing temporal or numeric values."""
    value = F.col(field)
    if field == "sale_date":
        if data_type in _TIME_TYPES:
            return value.cast("timestamp_ntz")
    elif field == "transaction_id":
        if data_type in _INTEGER_TYPES:
            return value.cast("bigint")
        if data_type in ("float", "double"):
            return F.when(value == F.rint(value), value.try_cast("bigint"))
    elif field not in TEXT_FIELDS and data_type in (*_INTEGER_TYPES, "double"):
        return _nullify_missing(field, data_type, rules).cast("double")
    return parse_field(field, value.cast("string"), rules)


def _nullify_missing(field: str, data_type: str, rules: CleaningRules) -> Column:
    if data_type == "string":
        return missing_to_null(F.col(field), rules.missing_markers)
    if data_type in ("float", "double"):
        return F.when(~F.isnan(field), F.col(field))
    return F.col(field)
