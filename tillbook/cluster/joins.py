"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillbook.cluster.scratch import stage, stage_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024**2
# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48
# Upper bound on the compression ratio of a Parquet table with distinct keys.
_MAX_COMPRESSION = 256

# Maximum rows aggregated per task, which bounds the size of its hash table.
MAX_ROWS_PER_TASK = 1_000_000

# After salting the two most frequent keys per task, no other key fills more than half a task.
_HOT_KEYS_PER_TASK = 2
_MAX_HOT_KEYS = 10_000

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size. The false
# positive rate is about 1% at five million keys and 20% at twenty million.
_BLOOM_FILTER_WORDS = 2**20
# Above this load, the filter has too many false positives to be worth building.
_MAX_KEYS_PER_FILTER_WORD = 32
# Prefiltering only pays off for a large enough table, several times the size of the batch's keys.
_MIN_BYTES_TO_PREFILTER = 2 * 1024**2
_MIN_RATIO_TO_PREFILTER = 4
# Maximum number of integer key ranges pushed down to a scan, and candidate bucket widths in bits.
_MAX_KEY_RANGES = 64
_RANGE_BITS = (0, 8, 16, 24, 32, 44, 58)
# Below this size, a full shuffle is faster than finding the rows that can skip it.
MIN_BYTES_TO_SPLIT = 4 * 1024**2


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few ``rows`` per key, flagged as ``small`` if it can be broadcast.

    Create one with :meth:`of` or :meth:`staged`, which check the size, or with :meth:`large`.
    """

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Create a lookup from a DataFrame that is cheap to read twice, such as a table scan."""
        return cls(rows, fits_broadcast(rows))

    @classmethod
    def staged(cls, rows: DataFrame) -> "Lookup":
        """Stage ``rows`` and measure their size in the same pass."""
        staged_df, metrics = stage_with_metrics(rows, _fits_broadcast_expr(rows))
        return cls(staged_df, metrics["small"])

    @classmethod
    def large(cls, rows: DataFrame) -> "Lookup":
        """Create a lookup that is never broadcast, for tables that grow with the input."""
        return cls(rows, False)

    def where(self, condition: Column | str) -> "Lookup":
        """Filter the lookup by ``condition``."""
        return Lookup(self.rows.where(condition), self.small)

    def select(self, *columns: str) -> "Lookup":
        """Select a subset of the columns, with optional SQL aliases."""
        return Lookup(self.rows.selectExpr(*columns), self.small)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, row_count: int) -> int:
    """Return :func:`get_shuffle_partitions`, or more if needed to aggregate ``row_count`` rows."""
    return max(get_shuffle_partitions(rows), math.ceil(row_count / MAX_ROWS_PER_TASK))


def hash_is_in(columns: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate that checks whether the ``xxhash64`` of ``columns`` is in ``hashes``."""
    if not hashes:
        return F.lit(False)
    return F.expr(
        f"xxhash64({', '.join(columns)}) IN ({', '.join(f'{h}L' for h in hashes)})"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` are small enough to broadcast.

    The size estimate is sufficient for very small inputs. Otherwise a job measures the rows.
    """
    if _estimate_size_bytes(rows) * _MAX_COMPRESSION < MAX_BROADCAST_BYTES:
        return True
    return rows.agg(_fits_broadcast_expr(rows)).first().small


def lookup_join(
    rows: DataFrame,
    lookup: Lookup,
    on: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
) -> DataFrame:
    """Inner or left join ``rows``, whose join keys may be skewed, to ``lookup``.

    A small lookup is broadcast. A larger one uses a sort-merge join with salted hot keys: their
    rows are spread across all partitions by a row hash, and only their lookup rows are
    replicated. Finding the hot keys takes an extra pass over ``rows``, unless ``matches`` names a
    lookup column that holds the row count for each key.
    """
    if lookup.small:
        return rows.join(F.broadcast(lookup.rows), list(on), how)

    lookup_df = _align_key_types(lookup.rows, rows, on)
    num_partitions = get_shuffle_partitions(rows)
    is_hot = hash_is_in(on, _find_hot_keys(rows, lookup_df, on, matches))
    row_hash = F.hash(
        *[f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype]
    )
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot, F.pmod(row_hash, F.lit(num_partitions))).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
        ),
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_keys(
    table: DataFrame,
    batch: DataFrame,
    on: Sequence[str],
    cell_counts: Sequence[int] = (),
) -> DataFrame:
    """Filter ``table`` to a superset of the rows whose join key is in ``batch``.

    A Bloom filter of the batch's keys is applied during the scan, so that a small batch does not
    shuffle a large table. Each key sets three bits in one word of the filter. For an integer key,
    the batch's key ranges are also pushed down, which lets the scan skip most of a sorted table.
    Passing ``cell_counts`` from :func:`stage_and_prefilter` saves a pass when finding the ranges.
    """
    keys_df = _align_key_types(batch.select(*on), table, on)
    if not worth_narrowing(table, keys_df):
        return table
    if [dtype for _, dtype in keys_df.dtypes] == ["bigint"]:
        range_filter, key_count = _key_ranges(keys_df, *on, cell_counts)
        table = table.where(range_filter)
        if key_count > _MAX_KEYS_PER_FILTER_WORD * _BLOOM_FILTER_WORDS:
            return table
    bloom_df, join_condition = _build_bloom_filter(keys_df, on)
    return table.join(F.broadcast(bloom_df), join_condition, "left_semi")


def stage_and_prefilter(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Stage ``batch`` and return it along with ``table`` filtered by :func:`prefilter_by_keys`.

    Integer keys are counted while the batch is written, which avoids an extra read.
    """
    if all(
        [dtype for _, dtype in df.select(*on).dtypes] == ["bigint"]
        for df in (table, batch)
    ):
        staged_df, bucket_counts = stage_with_metrics(
            batch, *_approx_bucket_counts(*on)
        )
    else:
        staged_df, bucket_counts = stage(batch), {}
    return staged_df, prefilter_by_keys(
        table, staged_df, on, list(bucket_counts.values())
    )


def mark_possible_matches(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``_may_match``, true for all rows whose key is in ``keys`` and some false positives.

    Equal keys get the same flag. ``rows`` are never shuffled, regardless of the number of keys.
    """
    bloom_df, join_condition = _build_bloom_filter(
        _align_key_types(keys.select(*on), rows, on), on
    )
    joined_df = rows.join(F.broadcast(stage(bloom_df)), join_condition, "left")
    return joined_df.withColumn("_may_match", F.isnotnull("_word")).drop(
        "_word", "_bits"
    )


def split_possible_matches(marked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`mark_possible_matches` into possible matches and non-matches."""
    may_match = F.col("_may_match")
    return marked_df.where(may_match).drop("_may_match"), marked_df.where(
        ~may_match
    ).drop("_may_match")


def should_split(rows: DataFrame) -> bool:
    """Return whether scanning the keys of ``rows`` is likely cheaper than a full shuffle."""
    return _estimate_size_bytes(rows) >= MIN_BYTES_TO_SPLIT


def worth_narrowing(table: DataFrame, keys: DataFrame) -> bool:
    """Return whether prefiltering ``table`` by ``keys`` is likely cheaper than a full shuffle."""
    table_bytes = _estimate_size_bytes(table)
    return (
        table_bytes >= _MIN_BYTES_TO_PREFILTER
        and table_bytes >= _MIN_RATIO_TO_PREFILTER * _estimate_size_bytes(keys)
    )


def _build_bloom_filter(keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of ``keys``, one row per word, and the join condition to probe it."""
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftright({key_hash}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom_df = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return bloom_df, F.expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0")


def _approx_bucket_counts(key: str) -> list[Column]:
    """Return aggregates that estimate the number of distinct ``key`` buckets at each width."""
    return [
        F.approx_count_distinct(F.shiftright(key, bits)).alias(f"cells_{bits}")
        for bits in _RANGE_BITS[:-1]
    ]


def _key_ranges(
    keys: DataFrame, key: str, cell_counts: Sequence[int]
) -> tuple[Column, int]:
    """Return a range filter covering all ``key`` values, and their approximate distinct count."""
    bucket_counts = cell_counts or keys.agg(*_approx_bucket_counts(key)).first()
    bucket = F.shiftright(
        key, _RANGE_BITS[sum(count > _MAX_KEY_RANGES for count in bucket_counts)]
    )
    ranges = keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    predicates = [
        F.isnull(key) if low is None else F.col(key).between(low, high)
        for _, low, high in ranges
    ]
    return reduce(or_, predicates, F.lit(False)), bucket_counts[0]


def _find_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], matches: str | None
) -> list[int]:
    """Return the hashes of the most frequent join keys in ``rows``."""
    num_partitions = get_shuffle_partitions(rows)
    key_hash = F.xxhash64(*on).alias("key")
    if matches:
        counts_df = lookup_df.select(key_hash, F.col(matches).alias("count")).distinct()
    else:
        counts_df = rows.groupBy(key_hash).count()
    hot_keys_df = counts_df.where(f"count > {num_partitions}").orderBy(F.desc("count"))
    return [
        row.key
        for row in hot_keys_df.take(
            min(_HOT_KEYS_PER_TASK * num_partitions, _MAX_HOT_KEYS)
        )
    ]


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size for a scan) without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _fits_broadcast_expr(rows: DataFrame) -> Column:
    row_bytes = " + ".join(
        _byte_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    total_bytes = f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {row_bytes}), 0)"
    return F.expr(f"{total_bytes} <= {MAX_BROADCAST_BYTES} AS small")


def _byte_size_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_expr(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType | MapType):
        return f"24 + coalesce(8 * size({value}) + octet_length(STRING({value})), 0)"
    return "8"


def _align_key_types(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast ``keys`` to their types in ``reference_df``, as a value's hash depends on its type."""
    source_types = dict(rows.dtypes)
    target_types = dict(reference_df.dtypes)
    casts = {
        key: F.col(key).cast(target_types[key])
        for key in keys
        if source_types[key] != target_types[key]
    }
    return rows.withColumns(casts) if casts else rows
