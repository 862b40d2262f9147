"""CSV exports for BI tools, each written to a stable path."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.cluster.files import HadoopFileSystem
from tillbook.cluster.scratch import new_scratch_path, scratch_scope
from tillbook.functions.literals import create_dataframe

# UTF-8 with a header row and RFC 4180 quoting, so any string round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True)
class CsvExport:
    """A single CSV file with a header, sorted by ``order``, for metrics per day, label or run."""

    spark: SparkSession
    path: str
    schema: StructType
    order: Sequence[str]

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the file with ``rows``. Readers see either the old or new file."""
        with scratch_scope(self.spark):
            temp_dir = new_scratch_path(self.spark, "export")
            sorted_rows = rows.repartition(1).sortWithinPartitions(*self.order)
            writer = sorted_rows.select(self.schema.names).write
            writer.options(**CSV_OPTIONS).option("maxRecordsPerFile", 0).csv(temp_dir)
            [part_file] = HadoopFileSystem(self.spark, temp_dir).matching(
                temp_dir, "part-*"
            )
            HadoopFileSystem(self.spark, self.path).copy_over(part_file, self.path)

    def read(self) -> DataFrame:
        """Read the typed rows, or no rows if the file is missing. Empty strings are preserved."""
        if not HadoopFileSystem(self.spark, self.path).exists(self.path):
            return create_dataframe(self.spark, self.schema)
        return (
            self.spark.read.options(**CSV_OPTIONS)
            .csv(self.path, self.schema)
            .fillna("")
        )
