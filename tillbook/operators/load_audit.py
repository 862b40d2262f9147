"""Audits of each record's load outcome, including valid records that are not inserted."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join, prefilter_by_keys
from tillbook.cluster.scratch import stage
from tillbook.functions.labels import concat_matching_names
from tillbook.functions.literals import date_literal
from tillbook.operators import cleaning
from tillbook.operators.batches import is_after
from tillbook.operators.cleaning import DUPLICATE
from tillbook.operators.feed_audit import find_records_with_duplicate_ids
from tillbook.operators.loading import first_per_transaction, prefilter_stored_ids
from tillbook.rules import DEFAULT_RULES, CleaningRules
from tillbook.schemas import RAW_FIELDS, SALES, NON_KEY_INPUT_FIELDS
from tillbook.sources.csv_feed import CsvDelivery

_KEY = ["transaction_id"]


def reconcile_load(
    raw: DataFrame,
    stored: DataFrame,
    watermark: date | None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return row counts and revenue per delivery and load outcome.

    Every record has exactly one outcome. Records are pre-aggregated by id and delivery before they
    are compared, which limits each id to one row per delivery.
    """
    records = cleaning.classify_records(raw, rules).withColumn(
        "dropped_as",
        F.coalesce("_drop_reason", F.when(~is_after(watermark), "before_mark")),
    )
    amount = "IF(_drop_reason IS NULL, quantity * price_per_unit, NULL)"
    incoming = records.groupBy(
        "received_on",
        "dropped_as",
        F.expr("IF(dropped_as IS NULL, transaction_id, NULL) AS transaction_id"),
    ).agg(
        F.expr("count(*) AS records"),
        F.expr(f"sum({amount}) AS amount"),
        F.expr("min(src_seq) AS first_seq"),
        F.expr(f"min_by({amount}, src_seq) AS first_amount"),
    )
    stored_ids = prefilter_stored_ids(
        stored, cleaning.select_transaction_ids(raw, rules)
    )
    already_stored = stored_ids.withColumn("refused_as", F.lit("already_stored"))
    classified = incoming.join(already_stored, _KEY, "left").selectExpr(
        "*",
        """dropped_as IS NULL AND refused_as IS NULL
           AND first_seq = min(first_seq) OVER (PARTITION BY transaction_id) AS wins""",
    )
    # Count every raw row as a duplicate, then reassign each distinct record to its actual outcome.
    baseline = raw.selectExpr(
        "received_on", f"'{DUPLICATE}' AS outcome", "1L AS row_count"
    )
    adjustments = classified.selectExpr(
        "received_on",
        f"""stack(3,
            '{DUPLICATE}', -records, NULL,
            'inserted', IF(wins, 1L, 0L), IF(wins, first_amount, NULL),
            coalesce(dropped_as, refused_as, 'repeated_id'),
                records - IF(wins, 1, 0), amount - IF(wins, first_amount, 0)
        ) AS (outcome, row_count, revenue)""",
    )
    return (
        adjustments.unionByName(baseline, allowMissingColumns=True)
        .groupBy("received_on", "outcome")
        .agg(F.expr("sum(row_count) AS row_count"), F.expr("sum(revenue) AS revenue"))
        .where("row_count > 0")
    )


def ignored_corrections(
    raw: DataFrame, stored: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return clean feed rows that differ from the version of the sale retained by a load."""
    version = f"struct({', '.join(NON_KEY_INPUT_FIELDS)}, total_amount)"
    candidates = find_records_with_duplicate_ids(cleaning.as_feed(raw), rules, stored)
    clean = cleaning.clean_with_report(candidates, rules).rows
    incoming = stage(clean.selectExpr("src_seq", *_KEY, f"{version} AS offered"))
    existing = prefilter_by_keys(stored, incoming, _KEY)
    retained_versions = Lookup.staged(
        incoming.groupBy(*_KEY)
        .agg(
            F.expr("min_by(offered, src_seq) AS earliest"), F.expr("count(*) AS offers")
        )
        .join(
            existing.selectExpr(*_KEY, f"{version} AS stored").hint("merge"),
            _KEY,
            "left",
        )
        .where("offers > 1 OR stored IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "offers",
            "IF(stored IS NULL, 'feed', 'store') AS kept_in",
            "coalesce(stored, earliest) AS kept",
        )
    )
    changed = {
        name: F.expr(f"offered.{name} <> kept.{name}") for name in NON_KEY_INPUT_FIELDS
    }
    return (
        lookup_join(incoming, retained_versions, _KEY, matches="offers")
        .withColumn("changed_fields", concat_matching_names(changed))
        .where("changed_fields <> ''")
        .selectExpr(
            "src_seq",
            "transaction_id",
            "kept_in",
            "changed_fields",
            "kept.total_amount AS kept_amount",
            "offered.total_amount AS offered_amount",
        )
    )


def reconcile_file_counts(
    delivery: CsvDelivery, inserted: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each file's record count with the sales ``inserted`` by a load.

    Multiline records are also counted separately, since other tools split them. Each sale is
    matched to its source record by transaction id and a 64-bit hash of the non-key input fields.
    """
    is_multiline = F.concat_ws("", *RAW_FIELDS).rlike(r"[\r\n]")
    feed = delivery.as_feed("file_name", "file_no").withColumn(
        "has_break", is_multiline
    )
    valid = cleaning.enrich(
        cleaning.filter_valid_records(feed.drop("extra_fields"), rules), rules
    )
    row_hash = F.xxhash64(*NON_KEY_INPUT_FIELDS).alias("version")
    origin = F.expr("min_by(2 * file_no + INT(has_break), src_seq) AS origin")
    sales = (
        valid.groupBy(*_KEY, row_hash)
        .agg(origin)
        .join(
            inserted.select(*_KEY, row_hash, "total_amount").hint("merge"),
            [*_KEY, "version"],
        )
    )
    received_counts = feed.groupBy("file_no", "file_name").agg(
        F.expr("count(*) AS record_count"),
        F.expr("count_if(has_break) AS multiline_records"),
    )
    inserted_totals = sales.groupBy(F.expr("origin DIV 2 AS file_no")).agg(
        F.expr("count(*) AS rows_inserted"),
        F.expr("count_if(origin % 2 = 1) AS multiline_inserted"),
        F.expr("sum(total_amount) AS revenue_inserted"),
    )
    return (
        received_counts.join(inserted_totals, "file_no", "left")
        .drop("file_no")
        .fillna(0)
    )


def late_sales_lost(
    clean: DataFrame, stored: DataFrame, watermark: date | None
) -> DataFrame:
    """Return sales that per-delivery incremental loads miss because all their rows arrive late."""
    sales = stage(
        clean.select(
            "transaction_id", "src_seq", "received_on", "sale_ts", "total_amount"
        )
    )
    # The unpartitioned window stays small because there is one row per delivery day.
    prior_days = Window.orderBy("received_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = Lookup.staged(
        sales.groupBy("received_on")
        .agg(F.expr("to_date(max(sale_ts)) AS day"))
        .withColumn(
            "mark_at_arrival",
            F.greatest(F.max("day").over(prior_days), date_literal(watermark)),
        )
        .drop("day")
    )
    arrivals = lookup_join(sales, watermarks, ["received_on"]).withColumn(
        "is_late",
        F.expr("coalesce(sale_ts <= CAST(mark_at_arrival AS TIMESTAMP_NTZ), false)"),
    )
    on_time_ids = arrivals.where("NOT is_late").select(*_KEY).distinct()
    return (
        first_per_transaction(arrivals.where("is_late"))
        .join(on_time_ids.hint("merge"), _KEY, "left_anti")
        .join(prefilter_stored_ids(stored, sales), _KEY, "left_anti")
        .selectExpr(
            *sales.columns,
            "mark_at_arrival",
            "datediff(mark_at_arrival, to_date(sale_ts)) AS days_behind",
        )
    )


def repairable_sales(
    raw: DataFrame, stored: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return sales dropped only for a missing quantity, price or total, with the value filled in.

    The missing field is derived from the other two and named in ``repaired_field``. Ids that are
    already stored or have a clean record are excluded. The first repairable record per id is used.
    """
    derived = {
        "quantity": "try_divide(total_amount, price_per_unit)",
        "price_per_unit": "try_divide(total_amount, quantity)",
        "total_amount": "quantity * price_per_unit",
    }
    filled = {
        name: F.expr(f"coalesce({name}, {value})") for name, value in derived.items()
    }
    null_fields = concat_matching_names({name: F.isnull(name) for name in derived})
    valid = (
        cleaning.cast_fields(raw, rules)
        .withColumns(filled | {"repaired_field": null_fields})
        .where(cleaning.drop_reason(rules).isNull())
    )
    # Shuffle only the id for records that need no repair.
    record = f"struct(src_seq, repaired_field, {', '.join(NON_KEY_INPUT_FIELDS)})"
    repairable = (
        valid.selectExpr(*_KEY, f"IF(repaired_field = '', NULL, {record}) AS repaired")
        .groupBy(*_KEY)
        .agg(
            F.expr("min(repaired) AS earliest"),
            F.expr("bool_or(repaired IS NULL) AS is_loaded"),
        )
        .where("NOT is_loaded")
        .join(
            prefilter_stored_ids(stored, cleaning.select_transaction_ids(raw, rules)),
            _KEY,
            "left_anti",
        )
    )
    sales = cleaning.enrich(repairable.select(*_KEY, "earliest.*"), rules)
    return sales.select("src_seq", *SALES.names, "repaired_field")
