"""Feed ingestion and cleaning queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.labels import tidy_label
from tillbook.operators import cleaning, loading, summary
from tillbook.rules import ISO_DATE_FORMATS, AgeBand, CleaningRules, Limits
from tillbook.schemas import FILE_CHECKS, RAW_FIELDS, SALES, TYPED_FIELDS
from tillbook.sources import csv_feed, csv_lines
from tillbook.sources.datasets import read_feed, read_table, restore_csv_files

# Stricter rules for shops that use locale-specific date formats.
CUSTOM_RULES = CleaningRules(
    date_formats=(*ISO_DATE_FORMATS, "M/d/yyyy", "d.M.yyyy", "yyyy-M-d'T'H:mm:ss"),
    age=Limits(16, 100),
    quantity=Limits(0.01, 500),
    price_per_unit=Limits(0.01, 10_000),
    age_bands=(
        AgeBand("young", high=30, includes_high=False),
        AgeBand("middle", 30, 60, includes_high=False),
        AgeBand("senior", low=60),
    ),
)


def csv_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered CSV files and return each file's status and any rejection reason."""
    lines_df = csv_lines.strip_byte_order_marks(
        read_table(spark, data_dir, "csv_lines")
    )
    return csv_feed.inspect_files(lines_df).select(FILE_CHECKS.names)


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine raw string fields from the accepted CSV files, regardless of layout."""
    csv_dir = restore_csv_files(spark, data_dir)
    delivery = csv_feed.read_delivery(spark, csv_dir, scan=csv_lines.scan_parts)
    return delivery.records.select("file_name", *RAW_FIELDS)


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw fields to their target types, with null for missing or unparseable values."""
    return cleaning.cast_fields(read_table(spark, data_dir, "raw_sales")).drop(
        "received_on"
    )


def clean_sales_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, deduplicate, validate and enrich the feed."""
    result = cleaning.clean_with_report(read_feed(spark, data_dir))
    return result.rows.selectExpr("src_seq", *SALES.names)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows dropped at each cleaning stage."""
    return cleaning.clean_with_report(read_feed(spark, data_dir)).report


def clean_sales_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed with additional date formats, stricter limits and three age bands."""
    result = cleaning.clean_with_report(read_feed(spark, data_dir), CUSTOM_RULES)
    return result.rows.selectExpr("src_seq", *SALES.names)


def clean_sales_raw_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, checking for duplicates and missing values before casting."""
    clean_df = cleaning.clean_raw_first(read_feed(spark, data_dir))
    return clean_df.selectExpr("src_seq", *TYPED_FIELDS, "age_group")


def top_categories_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five categories by units sold directly from the raw feed."""
    valid_df = cleaning.filter_valid_records(read_feed(spark, data_dir))
    # The first valid record per ID is never a duplicate, so this one shuffle also deduplicates.
    sales_df = loading.first_per_transaction(
        valid_df.select("transaction_id", "src_seq", "product_category", "quantity")
    )
    labelled_df = sales_df.withColumn(
        "product_category", tidy_label(sales_df["product_category"])
    )
    return summary.top_categories(labelled_df)
