"""Test that skew-handling operators return correct results and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.compare import assert_same_rows
from tillbook.cluster import graph, joins
from tillbook.cluster.ordering import OrderedGroups
from tillbook.functions.literals import create_dataframe
from tillbook.schemas import table_schema

ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows share one hot key and the same time value."""
    return spark.range(ROWS).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', STRING(id % 999)) AS key",
        "IF(id % 2 = 0, 0, hash(id)) AS time",
    )


@pytest.fixture
def fixed_tasks(spark):
    """Disable adaptive query execution so Spark does not coalesce or split partitions."""
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def largest_task_share(df, required_col: str) -> float:
    tasks = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(required_col)
    )
    return max(task.rows for task in tasks.collect()) / ROWS


def assert_equal_frames(actual, expected) -> None:
    digests = [
        df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
        for df in (actual, expected)
    ]
    assert digests[0] == digests[1]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.usefixtures("fixed_tasks")
def test_ordered_groups_match_window_and_split_hot_key(skewed, keys):
    groups = OrderedGroups(skewed, keys, ["time", "id"])
    result = groups.calculate({"total": F.col("id")}, before=groups.previous("id"))
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected = skewed.select("*", F.sum("id").over(window), F.lag("id").over(window))
    assert_equal_frames(result, expected)
    assert largest_task_share(result, "total") < 0.3


@pytest.mark.parametrize(("how", "matches"), [("inner", None), ("left", "count")])
@pytest.mark.usefixtures("as_if_large", "fixed_tasks")
def test_large_lookup_join_matches_plain_join_and_splits_hot_key(skewed, how, matches):
    lookup = skewed.groupBy("key").count().where("key <> '7'")
    result = joins.lookup_join(
        skewed, joins.Lookup.of(lookup), ["key"], how, matches=matches
    )
    assert_equal_frames(result, skewed.join(lookup, "key", how))
    assert largest_task_share(result, "count") < 0.3


def test_broadcasts_are_limited_by_bytes_not_rows(spark):
    df = spark.range(100_000)
    assert joins.fits_broadcast(df)
    for wide_expr in (
        "repeat(id, 200)",
        "struct(id, repeat(id, 200))",
        "array(repeat(id, 200))",
    ):
        assert not joins.fits_broadcast(df.selectExpr(f"{wide_expr} AS value"))


def test_prefilter_applies_only_for_small_batches(spark):
    table = spark.range(1_000_000)
    batch = spark.range(999_998, 1_000_003)
    assert joins.prefilter_by_keys(table, batch, ["id"]).count() == 2
    assert (
        joins.prefilter_by_keys(
            table, batch.selectExpr("INT(id) AS id"), ["id"]
        ).count()
        == 2
    )
    assert joins.prefilter_by_keys(table, spark.range(10**9), ["id"]) is table


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = joins.prefilter_by_keys(
        spark.range(2_000_000), spark.range(400_000), ["id"]
    )
    counts_by_match = dict(filtered.groupBy(F.expr("id < 400000")).count().collect())
    assert counts_by_match[True] == 400_000
    assert counts_by_match.get(False, 0) < 1_000


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    edges = [(node, node + 1) for node in range(299)] + [
        (1_000, n) for n in range(1_001, 1_200)
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (5_000, 5_000)]
    random.Random(0).shuffle(edges)
    schema = table_schema(a=LongType(), b=LongType())
    edges_df = create_dataframe(spark, schema, *[{"a": a, "b": b} for a, b in edges])
    result = graph.connected_components(edges_df)
    assert_same_rows(
        result.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
        .collect(),
        [(0, 300), (1_000, 200), (-3, 3)],
    )
