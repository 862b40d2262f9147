"""Connected components by randomised contraction.

A node's parent is its neighbour with the lowest hash. In each iteration, every node merges into
its parent or grandparent, whichever has the lower hash. A star graph collapses in one iteration,
and a chain of any length loses a constant fraction of its nodes (based on Boegeholz, Brand and
Todor, "In-database connected component analysis", 2020). This repeats until no edges remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.scratch import stage_with_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges between ``a`` and ``b``.

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    mappings: list[Lookup] = []
    edges_df, edge_count = _simplify_edges(edges_df)
    while edge_count:
        mapping = _merges(edges_df, seed=len(mappings))
        mappings.append(mapping)
        edges_df, edge_count = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges_df, "a", mapping), "b", mapping)
        )
    if not mappings:
        return edges_df.selectExpr("a AS node", "b AS component")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = Lookup.staged(
            _relabel_nodes(mapping.rows, "component", components)
        )
    return components.rows


def _simplify_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, then return the staged edges and their count."""
    canonical_df = edges_df.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage_with_count(canonical_df.distinct())


def _merges(edges_df: DataFrame, seed: int) -> Lookup:
    """Map each ``node`` to the ``component`` it merges into in this iteration."""

    def build_sort_key(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS draw, {column} AS node)"

    parents = Lookup.staged(
        edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min({build_sort_key('neighbour')}).node AS parent"))
    )
    grandparents = parents.select("node AS parent", "parent AS grandparent")
    return Lookup.staged(
        lookup_join(parents.rows, grandparents, ["parent"]).selectExpr(
            "node",
            f"least({build_sort_key('parent')}, {build_sort_key('grandparent')}).node AS component",
        )
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    targets = mapping.select(f"node AS {column}", "component AS target")
    return (
        lookup_join(df, targets, [column], "left")
        .withColumn(column, F.coalesce("target", column))
        .select(df.columns)
    )
