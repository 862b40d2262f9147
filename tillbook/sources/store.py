"""The store: every table that the jobs maintain, under one root folder."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.literals import create_dataframe
from tillbook.sources.exports import CsvExport
from tillbook.sources.tables import Table, TableSet


class Store:
    """Provides access to the tables under ``root``. Construction performs no I/O."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.sales = Table(
            spark,
            f"{root}/sales",
            schemas.SALES,
            ["sale_year", "sale_month"],
            ["transaction_id"],
        )
        self.summary = Table(spark, f"{root}/summary", schemas.STORED_SUMMARY)
        self.history = Table(
            spark, f"{root}/history", schemas.SUMMARY_HISTORY, ["run_id"]
        )
        self.quality_log = Table(
            spark, f"{root}/quality_log", schemas.STORED_QUALITY_LOG
        )
        self.checkpoint = Table(spark, f"{root}/checkpoint", schemas.LOAD_CHECKPOINT)
        self.quarantine = Table(spark, f"{root}/quarantine", schemas.REJECTED_ROWS)
        self.quarantined_sales = Table(
            spark, f"{root}/quarantined_sales", schemas.QUARANTINED_SALES, ["sale_year"]
        )
        self.file_checks = Table(
            spark, f"{root}/file_checks", schemas.STORED_FILE_CHECKS, ["run_id"]
        )
        self.summary_export = CsvExport(
            spark,
            f"{root}/exports/sales_summary.csv",
            schemas.SUMMARY_EXPORT,
            ["metric", "summary_date", "dimension"],
        )
        self.quality_log_export = CsvExport(
            spark, f"{root}/exports/quality_log.csv", schemas.QUALITY_LOG, ["run_id"]
        )
        self.star_schema = TableSet(spark, f"{root}/star_schema")
        self.report = TableSet(spark, f"{root}/report")
        self.dashboard = TableSet(spark, f"{root}/dashboard")

    def high_water_mark(self) -> date | None:
        """Return the last processed sale date. ``None`` means that every sale is new."""
        latest = (
            self.checkpoint.read()
            .orderBy(F.desc_nulls_last("last_processed_date"))
            .first()
        )
        return latest.last_processed_date if latest else None

    def save_high_water_mark(self, sale_date: date | None, **notes: str) -> None:
        """Save the last processed sale date, or clear it with ``None``."""
        row = {"last_processed_date": sale_date}
        self.checkpoint.replace(
            create_dataframe(self.spark, schemas.LOAD_CHECKPOINT, row), **notes
        )

    def last_run(self) -> Row | None:
        """Return the audit log row with the highest run ID."""
        return self.quality_log.read().orderBy(F.desc("run_id")).first()

    def export_summary(self) -> None:
        """Overwrite the summary CSV export used by BI tools."""
        self.summary_export.replace(
            self.summary.read().withColumnRenamed("metric_value", "value")
        )

    def exported_summary(self) -> DataFrame:
        """Read the summary CSV export as a typed DataFrame."""
        return self.summary_export.read().withColumnRenamed("value", "metric_value")

    def export_quality_log(self) -> None:
        """Overwrite the audit log CSV export, which has one row per run."""
        self.quality_log_export.replace(self.quality_log.read())

    def register_views(self) -> None:
        """Register the main tables as temporary views for Spark SQL."""
        views = {
            "sales": self.sales,
            "sales_summary": self.summary,
            "sales_summary_history": self.history,
            "run_log": self.quality_log,
            "file_checks": self.file_checks,
            "quarantined_sales": self.quarantined_sales,
        }
        for name, table in views.items():
            table.read().createOrReplaceTempView(name)
