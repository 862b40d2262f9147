"""Backfill a streaming job's tables by replaying historical data through the job.

The rows are split into batches, called arrivals, which are moved into the stream's source directory
one at a time. The job is restarted for each arrival and runs until it has processed all available
data, so it resumes from its checkpoint every time.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.cluster.files import HadoopFileSystem
from tillbook.cluster.scratch import new_scratch_path, scratch_scope
from tillbook.sources import csv_lines
from tillbook.sources.store import Store

_MIN_ARRIVALS = 3
# Larger inputs are split into more arrivals to keep the micro-batch size bounded.
MAX_ROWS_PER_ARRIVAL = 500_000_000
_MIN_ROWS_PER_FILE = 20_000
_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 5

StreamingJob = Callable[[DataFrame, Store, str], StreamingQuery]


def assign_arrivals_by_range(rows: DataFrame, column: str) -> Column:
    """Return arrival numbers that range-partition rows about evenly by a numeric ``column``."""
    arrival_count = _compute_arrival_count(rows)
    probabilities = [i / arrival_count for i in range(1, arrival_count)]
    boundaries = F.lit(
        rows.approxQuantile(column, probabilities, 0.03 / arrival_count)
    ).cast("array<double>")
    return F.size(F.filter(boundaries, lambda boundary: F.col(column) > boundary))


def assign_arrivals_by_hash(rows: DataFrame, column: str) -> Column:
    """Return arrival numbers hashed from ``column``, so rows with equal values arrive together."""
    return F.expr(f"pmod(xxhash64({column}), {_compute_arrival_count(rows)})")


def replay_rows(
    rows: DataFrame, arrival_col: Column, store: Store, job: StreamingJob
) -> None:
    """Run ``job`` on ``rows`` as a Parquet stream, with enough files per arrival for all cores."""
    spark = rows.sparkSession
    file_count = _compute_arrival_count(rows) * spark.sparkContext.defaultParallelism
    rows_per_file = max(rows.count() // file_count, _MIN_ROWS_PER_FILE)

    def start_query(source_dir: str, checkpoint_dir: str) -> StreamingQuery:
        stream_df = spark.readStream.schema(rows.schema).parquet(source_dir)
        return job(stream_df.drop("arrival"), store, checkpoint_dir)

    with scratch_scope(spark):
        root = new_scratch_path(spark, "replay")
        writer = rows.withColumn("arrival", arrival_col).write.partitionBy("arrival")
        with _enable_concurrent_writers(spark):
            writer.option("maxRecordsPerFile", rows_per_file).parquet(f"{root}/waiting")
        _deliver(spark, root, start_query)


def replay_files(
    lines_df: DataFrame, arrival_col: Column, store: Store, job: StreamingJob
) -> None:
    """Run ``job`` on the archived lines in ``lines_df`` as a stream of CSV files."""
    spark = lines_df.sparkSession
    staged_df = lines_df.withColumn("arrival", arrival_col)

    def start_query(source_dir: str, checkpoint_dir: str) -> StreamingQuery:
        return job(
            csv_lines.scan_parts(spark.readStream, source_dir), store, checkpoint_dir
        )

    with scratch_scope(spark):
        root = new_scratch_path(spark, "replay")
        csv_lines.write_part_files(staged_df, f"{root}/waiting", ["arrival"])
        _deliver(spark, root, start_query)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write several arrival partitions concurrently to avoid a sort."""
    previous_limit = spark.conf.get(_MAX_OPEN_FILES_CONF)
    spark.conf.set(_MAX_OPEN_FILES_CONF, max(int(previous_limit), _MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_MAX_OPEN_FILES_CONF, previous_limit)


def _compute_arrival_count(rows: DataFrame) -> int:
    return max(_MIN_ARRIVALS, math.ceil(rows.count() / MAX_ROWS_PER_ARRIVAL))


def _deliver(
    spark: SparkSession, root: str, start: Callable[[str, str], StreamingQuery]
) -> None:
    fs = HadoopFileSystem(spark, root)
    staged_partitions = fs.partitions(f"{root}/waiting", ["arrival"])
    for arrival in sorted(
        int(name.removeprefix("arrival=")) for name in staged_partitions
    ):
        fs.move(f"{root}/waiting/arrival={arrival}", f"{root}/inbox/arrival={arrival}")
        start(f"{root}/inbox", f"{root}/progress").awaitTermination()
