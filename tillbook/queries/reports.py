"""Reporting queries: the sales summary, the standard queries and the run report."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.literals import timestamp_literal
from tillbook.operators.summary import run_standard_queries
from tillbook.plans.report import refresh_report
from tillbook.plans.star_schema import CUSTOMER_KEY, publish_star_schema
from tillbook.plans.summaries import rebuild_summary
from tillbook.queries import RUN_TIME
from tillbook.schemas import SUMMARY
from tillbook.sources.datasets import create_working_copy
from tillbook.sources.store import Store

# Metrics in the report's overview section, in display order.
OVERVIEW_COLUMNS = (
    "total_runs",
    "total_rows_input",
    "duplicate_rows_dropped",
    "rows_dropped_null_required",
    "rows_dropped_type_conversion",
    "rows_output_clean",
    "total_rows_dropped",
)


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the long-format BI summary from the full sales table."""
    return (
        _create_store_with_summary(spark, data_dir)
        .summary.read()
        .select(*SUMMARY.names)
    )


def summary_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary to CSV and read it back."""
    store = _create_store_with_summary(spark, data_dir)
    store.export_summary()
    return store.exported_summary()


def standard_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by units, revenue by gender and last five days' revenue."""
    _create_store_with_summary(spark, data_dir).register_views()
    return _union_named_tables(
        run_standard_queries(spark.table("sales_summary")), "query_name"
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the run report and union its tables into one DataFrame of numbered rows."""
    store = _create_store_with_summary(spark, data_dir, "quality_log")
    refresh_report(store, RUN_TIME)
    tables = store.report.read()

    stack_args = ", ".join(
        f"{i}, '{name}', {name}" for i, name in enumerate(OVERVIEW_COLUMNS, start=1)
    )
    run_sections = {
        "overview": tables.pop("overview").selectExpr(
            f"stack({len(OVERVIEW_COLUMNS)}, {stack_args})", "run_timestamp"
        ),
        "recent_runs": tables.pop("recent_runs").select(
            "run_no", "run_status", "total_rows_dropped", "run_timestamp"
        ),
    }
    label_expr = "concat_ws('|', metric, summary_date, dimension)"
    tables["summary"] = tables["summary"].selectExpr(
        f"row_number() OVER (ORDER BY {label_expr}) AS row_no",
        f"{label_expr} AS label",
        "metric_value",
    )
    sales_sections_df = _union_named_tables(tables, "section").withColumn(
        "run_timestamp", timestamp_literal(RUN_TIME)
    )
    return _union_named_tables(run_sections, "section").union(sales_sections_df)


def bi_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return each customer dimension version with its sales totals."""
    store = create_working_copy(spark, data_dir, "stored_sales")
    publish_star_schema(store)
    tables = store.star_schema.read()
    totals_df = (
        tables["sales"]
        .groupBy(*CUSTOMER_KEY)
        .agg(F.expr("count(*) AS transactions"), F.expr("sum(total_amount) AS revenue"))
    )
    return tables["customers"].join(totals_df, CUSTOMER_KEY)


def _create_store_with_summary(
    spark: SparkSession, data_dir: str, *more_tables: str
) -> Store:
    store = create_working_copy(spark, data_dir, "stored_sales", *more_tables)
    rebuild_summary(store, RUN_TIME)
    return store


def _union_named_tables(tables: dict[str, DataFrame], name_col: str) -> DataFrame:
    """Union the tables, tagging each row with its table name in ``name_col``.

    The first three columns of each table must be a row number, a label and an amount.
    """
    tagged_dfs = []
    for name, df in tables.items():
        row_no_col, label_col, amount_col, *other_cols = df.columns
        tagged_dfs.append(
            df.selectExpr(
                f"'{name}' AS {name_col}",
                f"INT({row_no_col}) AS row_no",
                f"STRING({label_col}) AS label",
                f"DOUBLE({amount_col}) AS amount",
                *other_cols,
            )
        )
    return reduce(DataFrame.union, tagged_dfs)
