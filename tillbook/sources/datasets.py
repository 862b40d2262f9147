"""Read data folders, which hold a feed and a store snapshot as ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.cluster.files import HadoopFileSystem
from tillbook.cluster.scratch import new_scratch_path
from tillbook.sources.csv_lines import write_part_files
from tillbook.sources.store import Store

TABLE_SCHEMAS = {
    "raw_sales": schemas.RAW_SALES,
    "csv_lines": schemas.CSV_LINES,
    "stored_sales": schemas.SALES,
    "load_checkpoint": schemas.LOAD_CHECKPOINT,
    "quality_log": schemas.QUALITY_LOG,
    "summary_history": schemas.SUMMARY_HISTORY,
    "dashboard_slices": schemas.DASHBOARD_SLICES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder using its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales feed from a data folder."""
    return read_table(spark, data_dir, "raw_sales")


def create_working_copy(spark: SparkSession, data_dir: str, *table_names: str) -> Store:
    """Create a scratch store initialized from the given tables of a data folder.

    This is a shallow clone: it references the source files and writes only to its own location, so
    no data is copied. Tables that are not listed, or are missing from the folder, start empty.
    """
    store = Store(spark, new_scratch_path(spark, "store"))
    target_tables = {
        "stored_sales": store.sales,
        "load_checkpoint": store.checkpoint,
        "quality_log": store.quality_log,
        "summary_history": store.history,
    }
    fs = HadoopFileSystem(spark, data_dir)
    if not fs.exists(data_dir):
        raise FileNotFoundError(f"No data folder at {data_dir}")
    for name in table_names:
        if fs.exists(path := f"{data_dir}/{name}.parquet"):
            target_tables[name].start_from(path)
    return store


def restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the data folder's archived CSV lines as part files and return the output path."""
    lines = read_table(spark, data_dir, "csv_lines")
    folder = new_scratch_path(spark, "delivery")
    if lines.isEmpty():
        raise ValueError(f"No records to restore: {data_dir} holds no CSV lines")
    write_part_files(lines, folder)
    return folder
