"""Sharding by consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node clockwise from
its key. A shard accepts rows up to its capacity; the rest overflow clockwise to the next shard
with spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018).

Rows are assigned in rounds. Each round fills at least one shard, and usually half of those still
open. Rounds after the first process only the overflow, a few percent of the rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage, stage_with_count, stage_with_metrics
from tillbook.llm.documents import nest_rows, unnest_rows

_RING_BITS = 63


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it, in shuffled order.

    A shard holds at most ``1 + slack`` times its equal share, rounded up. With no slack, row counts
    differ by at most one; more slack keeps more rows on the shard they first hash to.

    Null is a valid key. Rows with equal keys hash to the same ring position and overflow in input
    order, so a hot key spreads over several shards. Empty input returns no rows.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    numbered_df, pending_count = stage_with_count(
        nest_rows(
            df,
            row_no=F.monotonically_increasing_id(),
            position=_ring_position(F.col(key_col)),
            turn=F.xxhash64(F.lit("turn"), key_col),
        )
    )
    target_size = F.lit(pending_count // num_shards) + (
        F.col("id") < pending_count % num_shards
    ).cast("long")
    open_shards_df = df.sparkSession.range(num_shards, numPartitions=1).select(
        F.expr("INT(id) AS shard"),
        F.expr("0L AS load"),
        F.ceil(target_size * (1 + slack)).alias("capacity"),
    )
    pending_df = numbered_df.drop("row")
    assigned_df = pending_df.selectExpr("row_no", "0 AS shard", "0L AS slot").limit(0)
    while pending_count:
        routed_df = _find_next_open_shard(
            pending_df, open_shards_df, num_shards, virtual_nodes
        )
        ranked_df = OrderedGroups(
            routed_df, ["shard"], ["turn", "row_no"], pending_count
        ).numbered("place")
        round_df, metrics = stage_with_metrics(
            ranked_df.withColumn("slot", F.expr("load + place - 1")),
            F.expr("count_if(slot >= capacity) AS overflow"),
        )
        assigned_df = assigned_df.union(
            round_df.where("slot < capacity").select(assigned_df.columns)
        )
        pending_df = round_df.where("slot >= capacity").select(pending_df.columns)
        if pending_count := metrics["overflow"]:
            open_shards_df = _update_open_shards(open_shards_df, round_df)
    return unnest_rows(numbered_df.join(assigned_df, "row_no"), "shard", "slot")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write assigned rows to Parquet, partitioned by ``shard`` and sorted by ``slot`` across files."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _ring_position(*cols: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - _RING_BITS)


def _find_next_open_shard(
    pending_df: DataFrame,
    open_shards_df: DataFrame,
    num_shards: int,
    virtual_nodes: int,
) -> DataFrame:
    """Join each pending row to the first open shard clockwise from its ring position.

    The ring is divided into equal-width buckets (``cell``), about one per virtual node. This turns
    the range join into an equi-join on the bucket, which overlaps two ranges on average.
    """
    cell_bits = _RING_BITS - math.ceil(math.log2(num_shards * virtual_nodes))
    cells_sql = (
        f"sequence(shiftright(arc_from, {cell_bits}), shiftright(arc_to, {cell_bits}))"
    )
    ranges_df = _build_ring_ranges(open_shards_df, virtual_nodes).withColumn(
        "cell", F.explode(F.expr(cells_sql))
    )
    bucketed_df = pending_df.withColumn("cell", F.shiftright("position", cell_bits))
    return (
        lookup_join(bucketed_df, Lookup.staged(ranges_df), ["cell"])
        .where("position BETWEEN arc_from AND arc_to")
        .select(*pending_df.columns, *open_shards_df.columns)
    )


def _build_ring_ranges(open_shards_df: DataFrame, virtual_nodes: int) -> DataFrame:
    """Build the hash range ending at each virtual node. The first also owns the wraparound range."""
    ring_window = Window.orderBy("point", "shard")
    full_ring_window = ring_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        open_shards_df.withColumn(
            "node", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes)))
        )
        .withColumn("point", _ring_position(F.col("shard"), F.col("node")))
        .withColumn("previous", F.lag("point").over(ring_window))
        .withColumn("last_point", F.max("point").over(full_ring_window))
        .selectExpr(
            *open_shards_df.columns,
            f"""stack(2, coalesce(previous + 1, 0), point,
                         if(previous IS NULL, last_point + 1, NULL), {2**_RING_BITS - 1})
                AS (arc_from, arc_to)""",
        )
        .where("arc_from <= arc_to")
    )


def _update_open_shards(open_shards_df: DataFrame, round_df: DataFrame) -> DataFrame:
    shard_counts_df = round_df.groupBy("shard").agg(F.expr("count(*) AS arrivals"))
    return stage(
        open_shards_df.join(shard_counts_df, "shard", "left")
        .selectExpr("shard", "load + coalesce(arrivals, 0) AS load", "capacity")
        .where("load < capacity")
    )
