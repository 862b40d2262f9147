"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores the deduplicated payloads,
keyed by SHA-256. ``headers`` stores the raw header bytes of every record, with the address of its
payload. Joining the two reconstructs the original records byte for byte.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.llm.warc import RECORD_END


def write_archive(records_df: DataFrame, path: str) -> None:
    """Write ``header`` and ``payload`` records to a new archive. The input is read more than once.

    Payloads with the same address are compared in full, raising ``ValueError`` if they differ.
    Null is treated as empty. Duplicate records are preserved. Empty input gives an empty archive.
    """
    spark = records_df.sparkSession
    hashed_df = records_df.select(
        *[F.coalesce(name, F.lit(b"")).alias(name) for name in ("header", "payload")]
    ).withColumn("address", F.sha2("payload", 256))
    hashed_df.select("address", "header").write.parquet(
        f"{path}/headers", compression="zstd"
    )

    headers_df = _read_archive_table(spark, path, "header")
    duplicate_addresses = Lookup.staged(
        headers_df.groupBy("address").agg(F.expr("count(*) AS uses")).where("uses > 1")
    )
    joined_df = lookup_join(
        hashed_df.drop("header"),
        duplicate_addresses,
        ["address"],
        "left",
        matches="uses",
    )
    unique_df = joined_df.where("uses IS NULL").select("address", "payload")
    deduplicated_df = (
        joined_df.where("uses IS NOT NULL").select("address", "payload").distinct()
    )
    unique_df.union(deduplicated_df).write.parquet(
        f"{path}/payloads", compression="zstd"
    )

    duplicate_count = duplicate_addresses.rows.agg(
        F.expr("coalesce(sum(uses - 1), 0)")
    ).first()[0]
    if (
        _read_archive_table(spark, path, "payload").count()
        != headers_df.count() - duplicate_count
    ):
        raise ValueError(f"{path} does not hold exactly one payload for each address")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each original ``record`` in an archive, along with its ``header`` and ``payload``.

    Reading a payload that is missing, or whose hash no longer matches its address, fails the job.
    """
    verified_df = _read_archive_table(spark, path, "payload").where(
        "sha2(payload, 256) = address"
    )
    joined_df = lookup_join(
        _read_archive_table(spark, path, "header"),
        Lookup.large(verified_df),
        ["address"],
        "left",
    )
    payload_error = F.raise_error(
        F.concat(F.lit("Payload is missing or damaged: "), "address")
    )
    return joined_df.select(
        "header", F.coalesce("payload", payload_error).alias("payload")
    ).withColumn("record", F.concat("header", "payload", F.lit(RECORD_END)))


def _read_archive_table(spark: SparkSession, path: str, column: str) -> DataFrame:
    return spark.read.schema(f"address string, {column} binary").parquet(
        f"{path}/{column}s"
    )
