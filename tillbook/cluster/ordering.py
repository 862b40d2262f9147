"""Window calculations over groups that may be too large for one task.

A standard window sorts each group in a single task, and a skewed key can hold a third of all rows.
This module picks evenly spaced range boundaries from a small sample. A group that spans several
boundaries is split into blocks, each block is sorted independently, and only one row of totals per
block is propagated to later blocks.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.cluster.joins import (
    Lookup,
    hash_is_in,
    lookup_join,
    get_shuffle_partitions,
)
from tillbook.cluster.scratch import stage_with_count

MIN_ROWS_PER_BLOCK = 2_000
# Bounds the sample, the boundaries and the block offsets, regardless of data or cluster size.
_MAX_BLOCKS = 20_000
_BLOCKS_PER_TASK = 4
_SAMPLED_ROWS_PER_BLOCK = 24
# Boundaries are serialised as JSON, which handles any column type without converting to Python.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class OrderedGroups:
    """``rows`` grouped by ``keys`` and sorted by ``order_by``, which must be unique per group.

    With no keys, the whole table is one group. The rows are read more than once, so they should
    come from a table or be staged. Passing ``row_count`` avoids a count job.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        self._group = f"struct({', '.join(keys) or '0'})"
        self._position = f"struct({self._group} AS _group, {', '.join(order_by)})"
        candidates_df = rows.selectExpr(
            f"struct({self._position} position, struct(*) content) AS cut"
        )
        self._cut_type = candidates_df.schema["cut"].dataType
        boundaries = _select_range_boundaries(
            candidates_df, rows.count() if row_count is None else row_count
        )
        self._cuts = [boundary.json for boundary in boundaries]
        self.is_split = hash_is_in(
            [self._group], sorted({boundary.group_hash for boundary in boundaries})
        )
        # Sorting by a hash first distinguishes most blocks with a single integer comparison.
        self._rows = self._with_block(rows).withColumn(
            "_hash", F.xxhash64(*keys, "_block")
        )

    @property
    def within_block(self) -> WindowSpec:
        """A window partitioned by block. A block is the whole group unless that ``is_split``."""
        return Window.partitionBy("_hash", *self._keys, "_block")

    def previous(self, column: str) -> Column:
        """Return ``column`` from the group's previous row, or null, for use in :meth:`calculate`.

        The row preceding a block is its boundary row, so no data has to move between blocks.
        """
        window = self.within_block.orderBy(*self._order)
        block_lag = F.lag(column).over(window)
        if not self._cuts:
            return block_lag
        boundary = F.get(self._constant(self._cuts), F.expr("_block - 1"))
        return F.when(F.row_number().over(window) > 1, block_lag).when(
            boundary["position"]["_group"] == F.expr(self._group),
            boundary["content"][column],
        )

    def calculate(
        self, running_totals: dict[str, Column] | None = None, **columns: Column
    ) -> DataFrame:
        """Return the rows with ``columns`` and running totals (including the current row) added."""
        totals = running_totals or {}
        running_window = self.within_block.orderBy(*self._order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        block_sums = {
            name: F.sum(value).over(running_window) for name, value in totals.items()
        }
        df = self._rows.withColumns(block_sums | columns)
        if not (totals and self._cuts):
            return df.drop("_block", "_hash")
        return (
            df.withColumn("_group", F.expr(self._group))
            .join(F.broadcast(self._carried(totals)), ["_group", "_block"], "left")
            .withColumns(
                {
                    name: F.expr(f"{name} + coalesce(_before_{name}, 0)")
                    for name in totals
                }
            )
            .drop("_group", "_block", "_hash", *[f"_before_{name}" for name in totals])
        )

    def numbered(self, name: str) -> DataFrame:
        """Add the 1-based row number within each group as column ``name``."""
        return self.calculate({name: F.lit(1)})

    def _carried(self, totals: dict[str, Column]) -> DataFrame:
        """Sum the preceding blocks of each split group, giving at most two rows per boundary."""
        group_window = Window.partitionBy("_group").orderBy("_block")
        preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            self._rows.where(self.is_split)
            .groupBy(F.expr(f"{self._group} AS _group"), "_block")
            .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
            .select(
                "_group",
                "_block",
                *[
                    F.sum(name).over(preceding_blocks).alias(f"_before_{name}")
                    for name in totals
                ],
            )
        )

    def _with_block(self, rows: DataFrame) -> DataFrame:
        """Add ``_block``: the number of boundaries before the row if its group is split, else 0.

        Uses a binary search in which each step determines one bit of the block index.
        """
        position = F.when(self.is_split, F.expr(self._position))
        rows = rows.withColumns({"_position": position, "_block": F.lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = self._constant(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            is_after_midpoint = F.get(midpoints, "_block")["position"] < F.col(
                "_position"
            )
            next_bit = F.when(is_after_midpoint, 1).otherwise(0)
            rows = rows.withColumn("_block", F.expr("2 * _block") + next_bit)
        return rows.drop("_position")

    def _constant(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), ArrayType(self._cut_type), _JSON_OPTIONS
        )


def _select_range_boundaries(candidates_df: DataFrame, row_count: int) -> list[Row]:
    """Return the sorted boundaries of the large groups, as rows of ``json`` and ``group_hash``."""
    num_blocks = min(
        _BLOCKS_PER_TASK * get_shuffle_partitions(candidates_df),
        row_count // MIN_ROWS_PER_BLOCK,
        _MAX_BLOCKS,
    )
    if num_blocks < 2:
        return []
    stride = min(_SAMPLED_ROWS_PER_BLOCK, row_count // num_blocks)
    boundaries = (
        candidates_df.sample(fraction=num_blocks * stride / row_count, seed=0)
        .selectExpr("posexplode(sort_array(collect_list(cut))) AS (place, cut)")
        .where(f"(place + 1) % {stride} = 0")
        .select(
            F.to_json("cut", _JSON_OPTIONS).alias("json"),
            F.expr("xxhash64(cut.position._group) AS group_hash"),
        )
        .collect()
    )
    boundaries_per_group = Counter(boundary.group_hash for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if boundaries_per_group[boundary.group_hash] > 1
    ]


def rank_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each distinct ``value`` per group, with rank ``rows_below`` and size ``group_rows``.

    Equal values are aggregated before sorting. Use :func:`value_at` on the result.
    """
    counts_df, row_count = stage_with_count(
        rows.groupBy(*keys, value).agg(F.expr("count(*) AS _rows"))
    )
    group_sizes = Lookup.staged(
        counts_df.groupBy(*keys).agg(F.expr("sum(_rows) AS group_rows"))
    )
    ranked_df = OrderedGroups(counts_df, keys, [value], row_count).calculate(
        {"_through": F.col("_rows")}
    )
    return lookup_join(
        ranked_df.selectExpr(*keys, value, "_through - _rows rows_below"),
        group_sizes,
        keys,
    )


def value_at(value: str, position: str) -> Column:
    """Return an aggregate over :func:`rank_values` for the value at a 0-based sorted position."""
    return F.expr(f"max({value}) FILTER (WHERE rows_below <= {position})")
