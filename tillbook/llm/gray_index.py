"""An exact Hamming-distance self-join using a hierarchical index in Gray code order.

Fingerprints that are adjacent in Gray order share most of their leading bits. Each node of a tree
over that order stores the bits common to all fingerprints in its subtree as two masks: ``ones`` and
``zeros``. The number of conflicting bits between two nodes is a lower bound on the distance between
their descendants, so node pairs that exceed the threshold are pruned (based on Tang et al.,
"Efficient processing of Hamming-distance-based similarity-search queries over MapReduce").

The index is a forest. Fingerprints within the threshold match under at least one of a few bit
masks, so there is one tree per mask and masked value, and no cross-tree comparisons are needed.
Each tree is split into pages of bounded size. Spark joins traverse the levels above the pages,
which distributes a skewed tree across the cluster, and tasks traverse the levels within a page pair.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage, stage_with_metrics
from tillbook.llm.workers import Batches, map_batches

_PAGES_PER_NODE = 16
_NODE_PAIR_BATCH_SIZE = 2**14
_ALL_BITS = np.uint64(2**64 - 1)

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GrayIndex:
    """Index for matching fingerprints within a Hamming distance of ``max_distance``.

    The other settings affect only performance, not the result. The 64 bits are split into
    ``max_distance + root_blocks`` blocks, and each tree's root fixes ``root_blocks`` of them. Higher
    values give more index replicas and smaller trees. The default depends on the corpus size.
    """

    max_distance: int = 4
    root_blocks: int | None = None
    page_size: int = 2048

    def __post_init__(self) -> None:
        root_blocks = 1 if self.root_blocks is None else self.root_blocks
        if not 0 <= self.max_distance <= 64 - root_blocks < 64 or self.page_size < 1:
            raise ValueError(f"Not a usable index: {self}")

    def root_blocks_for(self, fingerprint_count: int) -> int:
        """Return ``root_blocks`` if set, otherwise the value that minimizes shuffle volume.

        In each index replica, a fingerprint is shuffled to its own page and, in the worst case, to
        every other page of its tree. With fixed roots, that cost is quadratic in the corpus size.
        """

        def estimate_shuffle_cost(root_blocks: int) -> float:
            block_count = self.max_distance + root_blocks
            tree_count = 2 ** (64 * root_blocks / block_count)
            return comb(block_count, root_blocks) * (
                1 + fingerprint_count / tree_count / self.page_size
            )

        candidates = range(1, 65 - self.max_distance)
        return self.root_blocks or min(candidates, key=estimate_shuffle_cost)

    def spanning_links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` with the same connected components as the full match graph.

        ``fingerprints`` must be materialized and unique on ``fingerprint``. Each task reduces its
        matches to star graphs to avoid emitting every pair in a dense cluster.
        """
        pages, metrics = stage_with_metrics(
            self._pages(fingerprints), F.expr("max(page) AS last")
        )
        page_pairs = pages.selectExpr(
            "leaves AS leaves_a", "slice(leaves, 1, 0) AS leaves_b"
        )
        if metrics["last"]:
            page_pairs = page_pairs.union(self._close_pages(pages, metrics["last"]))
        return map_batches(page_pairs, self._search_pages, "a long, b long")

    def _root_masks(self, root_blocks: int) -> list[int]:
        """Return signed 64-bit masks such that every matching pair is equal under at least one."""
        block_count = self.max_distance + root_blocks
        block_masks = [
            2 ** (64 * (i + 1) // block_count) - 2 ** (64 * i // block_count)
            for i in range(block_count)
        ]
        masks = map(sum, combinations(block_masks, root_blocks))
        return [mask - 2**64 * (mask >> 63) for mask in masks]

    def _pages(self, fingerprints: DataFrame) -> DataFrame:
        """Build one row per ``tree`` and ``page``, with its masks and ``leaves`` in Gray order."""
        ranked = fingerprints.selectExpr("fingerprint", "fingerprint AS gray_rank")
        for shift in (1, 2, 4, 8, 16, 32):
            prefix_xor = F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
            ranked = ranked.withColumn("gray_rank", prefix_xor)
        fingerprint_count = fingerprints.count()
        tree_keys = [
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in self._root_masks(self.root_blocks_for(fingerprint_count))
        ]
        entries = ranked.select(
            "fingerprint",
            # Flip the sign bit so that a signed sort matches the unsigned rank order.
            F.expr("gray_rank ^ shiftleft(1L, 63) AS gray_rank"),
            F.explode(F.array(*tree_keys)).alias("tree"),
        )
        trees = OrderedGroups(
            entries, ["tree"], ["gray_rank"], fingerprint_count * len(tree_keys)
        )
        has_candidates = trees.is_split | (F.count("*").over(trees.within_block) > 1)
        return (
            trees.calculate({"place": F.lit(1)}, has_company=has_candidates)
            .where("has_company")
            .groupBy("tree", F.expr(f"(place - 1) DIV {self.page_size} AS page"))
            .agg(
                F.expr("bit_and(fingerprint) AS ones"),
                F.expr("bit_and(~fingerprint) AS zeros"),
                F.expr(
                    "sort_array(collect_list(struct(place, fingerprint))).fingerprint leaves"
                ),
            )
        )

    def _close_pages(self, pages: DataFrame, last_page: int) -> DataFrame:
        """Return the leaves of each pair of distinct pages not pruned at the upper tree levels."""
        pairs = pages.where("page = 1").selectExpr("tree", "0L AS a", "0L AS b")
        pages = stage(pages.join(pairs, "tree", "left_semi"))
        spans = [1]
        while spans[-1] * _PAGES_PER_NODE <= last_page:
            spans.append(spans[-1] * _PAGES_PER_NODE)

        for span in reversed(spans):
            nodes = pages.groupBy("tree", F.expr(f"page DIV {span} AS node")).agg(
                F.expr("bit_and(ones) AS ones"), F.expr("bit_and(zeros) AS zeros")
            )
            for side in "ab":
                children = nodes.selectExpr(
                    "tree",
                    f"node DIV {_PAGES_PER_NODE} AS {side}",
                    f"struct(node, ones, zeros) AS child_{side}",
                )
                pairs = pairs.join(children, ["tree", side])
            min_distance_sql = (
                "bit_count(child_a.ones & child_b.zeros | child_a.zeros & child_b.ones)"
            )
            pairs = pairs.where(
                f"child_a.node <= child_b.node AND {min_distance_sql} <= {self.max_distance}"
            ).selectExpr("tree", "child_a.node AS a", "child_b.node AS b")

        pairs = pairs.where("a < b")
        for side in "ab":
            leaves = pages.selectExpr(
                "tree", f"page AS {side}", f"leaves AS leaves_{side}"
            )
            pairs = pairs.join(leaves, ["tree", side])
        return pairs.select("leaves_a", "leaves_b")

    def _search_pages(self, batches: Batches) -> Batches:
        """Yield edges for each page pair, self-joining the first page if the second is empty."""
        for batch in batches:
            pairs_by_height = defaultdict(list)
            for left, right in zip(*batch.columns, strict=True):
                pair = [
                    page.values.to_numpy().view(np.uint64) for page in (left, right)
                ]
                pairs_by_height[(max(map(len, pair)) - 1).bit_length()].append(pair)
            for height, pairs in pairs_by_height.items():
                a, b = self._stars(pairs, height)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    def _stars(self, page_pairs: list[Pairs], height: int) -> Pairs:
        """Return edges from matched fingerprints to the minimum of their connected component."""
        pages, root_pairs = [], []
        for pair in page_pairs:
            left_index = len(pages)
            pages.extend(filter(len, pair))
            root_pairs.append((left_index, len(pages) - 1))
        is_occupied = (
            np.arange(2**height) < np.array([[len(page)] for page in pages])
        ).ravel()
        # Padding leaves set both masks, so they conflict on every bit and don't affect parent masks.
        ones, zeros = np.full((2, len(is_occupied)), _ALL_BITS)
        ones[is_occupied] = np.concatenate(pages)
        zeros[is_occupied] = ~ones[is_occupied]

        unique_fingerprints, leaf_to_unique = np.unique(ones, return_inverse=True)
        component_ids = np.arange(len(unique_fingerprints))
        for a, b in self._close_leaves(ones, zeros, height, np.array(root_pairs).T):
            _union_components(component_ids, leaf_to_unique[a], leaf_to_unique[b])
        is_non_root = component_ids != np.arange(len(unique_fingerprints))
        return (
            unique_fingerprints[is_non_root],
            unique_fingerprints[component_ids[is_non_root]],
        )

    def _close_leaves(
        self, ones: np.ndarray, zeros: np.ndarray, height: int, root_pairs: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield matching leaves from pairs of binary trees, where node n has children 2n and 2n + 1."""
        levels = [(ones, zeros)]
        for _ in range(height):
            levels.append(tuple(masks[0::2] & masks[1::2] for masks in levels[-1]))

        stack = [(height, *root_pairs)]
        while stack:
            level, a, b = stack.pop()
            ones, zeros = levels[level]
            min_distances = np.bitwise_count(ones[a] & zeros[b] | zeros[a] & ones[b])
            is_candidate = (min_distances <= self.max_distance) & (a <= b)
            a, b = a[is_candidate], b[is_candidate]
            if level == 0:
                yield a, b
                continue
            for start in range(0, len(a), _NODE_PAIR_BATCH_SIZE):
                batch_slice = slice(start, start + _NODE_PAIR_BATCH_SIZE)
                children_a = (2 * a[batch_slice, None] + [0, 0, 1, 1]).ravel()
                children_b = (2 * b[batch_slice, None] + [0, 1, 0, 1]).ravel()
                stack.append((level - 1, children_a, children_b))


def _union_components(component_ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the components of each ``a``, ``b`` pair in place, using the smallest node as the ID."""
    while (needs_merge := component_ids[a] != component_ids[b]).any():
        a = component_ids[a[needs_merge]]
        b = component_ids[b[needs_merge]]
        np.minimum.at(component_ids, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(
            compressed := component_ids[component_ids], component_ids
        ):
            component_ids[:] = compressed
