"""Data quality audits for a raw feed: rejected records, duplicates and field-level defects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import (
    Lookup,
    lookup_join,
    mark_possible_matches,
    prefilter_by_keys,
    split_possible_matches,
    estimate_num_partitions,
)
from tillbook.cluster.scratch import stage
from tillbook.functions.labels import age_group, concat_matching_names, tidy_label
from tillbook.functions.parsing import missing_to_null
from tillbook.operators import cleaning
from tillbook.operators.cleaning import DUPLICATE, NULL_REQUIRED
from tillbook.rules import DEFAULT_RULES, CleaningRules
from tillbook.schemas import COUNTERS, RAW_FIELDS, RAW_SALES, TYPED_FIELDS
from tillbook.sources.csv_feed import CsvDelivery

# Target number of records sampled to detect frequent values. Affects performance only.
_SAMPLE_SIZE = 20_000


def rejected_rows(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw records that cleaning drops, with their drop reason and failed fields.

    The feed is parsed once. Only records with a potentially duplicated id are shuffled.
    """
    feed = cleaning.as_feed(raw)
    raw_columns = [name for name in RAW_SALES.names if name in feed.columns]
    candidates = stage(
        cleaning.with_typed_record(
            cleaning.flag_possible_duplicates(feed, rules), rules
        )
        .selectExpr(
            f"struct({', '.join(raw_columns)}) AS received",
            f"IF(_may_match, {_dedup_key(feed)}, NULL) AS identity",
            "_record.*",
        )
        .withColumn("drop_reason", cleaning.drop_reason(rules))
        .where("identity IS NOT NULL OR drop_reason IS NOT NULL")
        .select(
            "received.*",
            "identity",
            "drop_reason",
            _failed_fields(rules).alias("faults"),
        )
    )
    possible_duplicates = candidates.where("identity IS NOT NULL")
    duplicates = stage(
        possible_duplicates.groupBy("identity")
        .agg(F.expr("min(src_seq) AS first_seq"), F.expr("count(*) AS copies"))
        .where("copies > 1")
    )
    return (
        lookup_join(
            possible_duplicates,
            Lookup.large(duplicates),
            ["identity"],
            "left",
            matches="copies",
        )
        .unionByName(candidates.where("identity IS NULL"), allowMissingColumns=True)
        .where("first_seq < src_seq OR drop_reason IS NOT NULL")
        .selectExpr(
            *raw_columns,
            f"IF(first_seq < src_seq, '{DUPLICATE}', drop_reason) AS drop_reason",
            "IF(first_seq < src_seq, '', faults) AS failed_fields",
            "IF(first_seq < src_seq, first_seq, NULL) AS duplicate_of",
        )
    )


def duplicate_groups(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per duplicate group, with counts of copies, raw variants and deliveries."""
    cleaning.require_columns(raw, RAW_SALES.names)
    return (
        cleaning.with_typed_record(find_records_with_duplicate_ids(raw, rules), rules)
        .groupBy(F.expr(f"{_dedup_key(raw)} AS identity"))
        .agg(
            F.expr("min(src_seq) AS first_seq"),
            F.expr("max(src_seq) AS last_seq"),
            F.expr("max(_record.transaction_id) AS transaction_id"),
            F.expr("count(*) AS copies"),
            F.expr(f"count(DISTINCT struct({', '.join(RAW_FIELDS)})) AS spellings"),
            F.expr("count(DISTINCT received_on) AS deliveries"),
        )
        .where("copies > 1")
        .drop("identity")
    )


def find_records_with_duplicate_ids(
    feed: DataFrame, rules: CleaningRules, stored: DataFrame | None = None
) -> DataFrame:
    """Return records whose id is duplicated in the feed or already exists in ``stored``.

    Only ids are compared. The result includes all duplicates and corrections, and is usually a
    small fraction of the feed.
    """
    # Mapping unparseable ids to 0 can cause false positives, but never false negatives.
    keyed = feed.withColumn(
        "_id", F.zeroifnull(cleaning.parse_transaction_id(feed, rules))
    )
    ids = keyed.select("_id")
    if stored is not None:
        ids = ids.union(
            prefilter_by_keys(stored.selectExpr("transaction_id AS _id"), ids, ["_id"])
        )
    counts = ids.groupBy("_id").agg(F.expr("count(*) AS _sharing"))
    duplicate_ids = Lookup.staged(counts.where("_sharing > 1"))
    if not duplicate_ids.small:
        keyed, _ = split_possible_matches(
            mark_possible_matches(keyed, duplicate_ids.rows, ["_id"])
        )
    joined = lookup_join(keyed, duplicate_ids, ["_id"], "left", matches="_sharing")
    return joined.where("_sharing > 1").drop("_id", "_sharing")


def _dedup_key(feed: DataFrame) -> str:
    """Build the SQL deduplication key from the typed fields and any extra columns."""
    fields = [f"_record.{name}" for name in TYPED_FIELDS]
    return f"struct({', '.join([*fields, *cleaning.extra_columns(feed)])})"


def _failed_fields(rules: CleaningRules) -> Column:
    null_checks = {
        name: F.isnull(typed)
        for name, typed in zip(RAW_FIELDS, TYPED_FIELDS, strict=True)
    }
    out_of_range = {
        name: ~in_range for name, in_range in cleaning.build_range_checks(rules).items()
    }
    has_nulls = F.col("drop_reason") == NULL_REQUIRED
    return F.when(has_nulls, concat_matching_names(null_checks)).otherwise(
        concat_matching_names(out_of_range)
    )


def audit_files(
    delivery: CsvDelivery, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each file's status, with per-file drop counters for readable files."""
    per_file = cleaning.classify_records(delivery.as_feed("file_name"), rules).groupBy(
        "file_name"
    )
    checks = delivery.checks.join(
        per_file.agg(*cleaning.build_drop_counters()), "file_name", "left"
    )
    return checks.selectExpr(
        "file_name",
        "IF(rows_output_clean = 0, 'no_clean_rows', status) AS status",
        *COUNTERS,
    )


def profile_field_defects(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per delivery and field.

    Raw values are aggregated first, so each distinct value is parsed once per delivery.
    """
    text = F.col("text")
    field_name = F.col("field_name")
    status = F.when(missing_to_null(text, rules.missing_markers).isNull(), "missing")
    for field in RAW_FIELDS:
        value = cleaning.parse_field(field, text, rules)
        defect = F.when(value.isNull(), "unreadable")
        if limits := rules.limits.get(field):
            defect = defect.when(
                ~value.between(limits.low, limits.high), "out_of_range"
            )
        status = status.when(field_name == field, defect.otherwise("valid"))
    return (
        _count_raw_values(raw)
        .withColumn("verdict", status)
        .groupBy("received_on", "field_name")
        .agg(
            *[
                F.expr(f"sum(IF(verdict = '{kind}', count, 0)) AS {kind}_rows")
                for kind in ("missing", "unreadable", "out_of_range", "valid")
            ],
            F.expr("count_if(verdict <> 'missing') AS distinct_texts"),
        )
    )


def _count_raw_values(raw: DataFrame) -> DataFrame:
    """Count the occurrences of each raw value (``text``) per delivery and field.

    Only frequent values are aggregated map-side, since a task would have to hold nearly all rare
    values in memory. Rare values are aggregated after the shuffle, with the partition count scaled
    to the data volume.
    """

    def unpivot_fields(df: DataFrame) -> DataFrame:
        return df.unpivot("received_on", list(RAW_FIELDS), "field_name", "text")

    row_count = raw.count()
    values = unpivot_fields(raw)
    value_hash = F.xxhash64("field_name", "text")
    sample = unpivot_fields(
        raw.sample(_SAMPLE_SIZE / max(row_count, _SAMPLE_SIZE), seed=0)
    )
    frequent_hashes = stage(
        sample.groupBy(value_hash.alias("_hash")).count().where("count > 1")
    )
    frequent, rare = (
        values.join(F.broadcast(frequent_hashes), value_hash == F.col("_hash"), how)
        for how in ("left_semi", "left_anti")
    )
    repartitioned = rare.repartition(
        estimate_num_partitions(raw, row_count * len(RAW_FIELDS)), *values.columns
    )
    return (
        frequent.groupBy(values.columns)
        .count()
        .union(repartitioned.groupBy(values.columns).count())
    )


def find_label_variants(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """List each raw gender and category with its normalized label and that label's variant count."""
    raw_label = F.col("raw_label")
    label_counts = (
        raw.unpivot([], ["gender", "product_category"], "field_name", "raw_label")
        .where(~raw_label.isin(*rules.missing_markers) & raw_label.isNotNull())
        .groupBy("field_name", "raw_label")
        .count()
        .withColumn("clean_label", tidy_label(raw_label))
    )
    return label_counts.selectExpr(
        "field_name",
        "raw_label",
        "clean_label",
        "count AS row_count",
        "count(*) OVER (PARTITION BY field_name, clean_label) AS variants",
    )


def count_by_age_band(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count total, between-band and out-of-range records per delivery and age band."""
    age = F.col("age")
    in_gap = F.lit(False)
    for lower, upper in zip(rules.age_bands, rules.age_bands[1:], strict=False):
        if lower.high < upper.low:
            in_gap |= (age > lower.high) & (age < upper.low)
    return (
        raw.select("received_on", cleaning.parse_field("age", age, rules).alias("age"))
        .groupBy("received_on", age_group(age, rules.age_bands).alias("age_group"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.count_if(in_gap).alias("between_bands"),
            F.count_if(~cleaning.build_range_checks(rules)["age"]).alias(
                "out_of_range"
            ),
        )
    )


def find_total_mismatches(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, tolerance: float = 0.01
) -> DataFrame:
    """Return valid sales whose source total differs from quantity * price by ``tolerance`` or more.

    These mismatches are not visible after cleaning.
    """
    diff_expr = "total_amount - quantity * price_per_unit"
    # The cheap first predicate skips rounding for nearly all rows. Both run before the shuffle.
    mismatches = cleaning.filter_valid_records(raw, rules).where(
        f"abs({diff_expr}) > {tolerance}D - 0.0001D AND abs(round({diff_expr}, 4)) >= {tolerance}D"
    )
    return cleaning.first_copies(mismatches).selectExpr(
        "src_seq",
        "transaction_id",
        "total_amount AS stated_total",
        "quantity * price_per_unit AS computed_total",
        f"round({diff_expr}, 4) AS difference",
    )
