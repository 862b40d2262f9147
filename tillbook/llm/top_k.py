"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Dimensions are partitioned round-robin into slices, and a score is the sum of one partial score per
slice. For each query, a slice's partial scores form a list distributed across many tasks. Only a
small part of each list is shuffled (Cao and Wang, "Efficient top-k query calculation in
distributed networks", 2004):

1. Shortlist the top entries of each list. The k-th best full score among them is a safe cutoff.
   Partial scores may be negative, so the shortlist needs full scores rather than partial sums.
2. Send the cutoff to every list. A candidate can only reach it if at least one partial score
   reaches ``cutoff / slices``, so only those entries are emitted.
3. Candidates emitted by every list have exact scores, which raise the cutoff. Compute full scores
   for the remaining candidates whose upper bound still reaches it.

Each task processes tiles: one slice of a query block paired with that slice of a candidate block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.scratch import stage, stage_with_count
from tillbook.llm.workers import Batches, map_batches

_MAX_SQUARED_NORM = 2**62
_NO_CUTOFF = -(2**62) - 2**61
_QUERY_BATCH_SIZE = 256
_INNER_PRODUCT = (
    "aggregate(zip_with(query, vector, (x, y) -> nvl(x * y, 0)), 0L, (a, b) -> a + b)"
)

# Maps (partial scores, query fields, candidate ids) to the row and column indices to emit.
CandidateSelector = Callable[
    [np.ndarray, pa.StructArray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def quantise(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


@dataclass(frozen=True)
class ThresholdSearch:
    """Finds the top ``k`` candidates per query. The other settings only affect performance.

    More ``slices`` mean fewer dimensions per task but weaker pruning. More ``nominees`` (the
    shortlist size per list) tighten the cutoff. A block holds about ``block_size`` vectors.
    """

    k: int
    slices: int = 2
    nominees: int = 64
    block_size: int = 4096

    def __post_init__(self) -> None:
        if min(self.k, self.slices, self.nominees, self.block_size) < 1:
            raise ValueError(f"All settings must be positive: {self}")

    def top_k(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k.

        Both inputs need an integer ``vec_id`` and an integer array ``vector``. A query never
        matches the candidate with its own id, and ties go to the smaller id. Shorter vectors are
        zero-padded. Rows with a null id, vector or component are dropped, as are vectors with a
        norm above 2 ** 31, whose scores could overflow. Rows are deduplicated by id, keeping the
        smallest vector. A query with fewer than ``k`` candidates returns them all, or no rows if
        it has none.
        """
        valid_queries, query_count = stage_with_count(_filter_valid_vectors(queries))
        valid_candidates, candidate_count = stage_with_count(
            self._contenders(_filter_valid_vectors(candidates))
        )
        query_block_count = max(math.ceil(query_count / self.block_size), 1)
        candidate_block_count = max(math.ceil(candidate_count / self.block_size), 1)
        candidate_blocks = stage(
            self._blocks(valid_candidates, "candidate", candidate_block_count)
        )
        query_vectors = Lookup.of(valid_queries).select(
            "vec_id AS query_id", "vector AS query"
        )

        def compute_partial_scores(
            queries: DataFrame, choose: CandidateSelector
        ) -> DataFrame:
            query_blocks = self._blocks(queries, "query", query_block_count)
            tiles = _replicate_blocks(
                query_blocks, "candidate", candidate_block_count
            ).join(
                _replicate_blocks(candidate_blocks, "query", query_block_count).hint(
                    "merge"
                ),
                ["query_block", "candidate_block", "slice"],
            )
            return map_batches(
                tiles.select("query_rows", "candidate_rows"),
                partial(_scan_tiles, choose),
                "query_id long, vec_id long, partial long",
            )

        def compute_full_scores(pairs: DataFrame) -> DataFrame:
            with_vectors = pairs.select("query_id", "vec_id").join(
                valid_candidates, "vec_id"
            )
            return lookup_join(with_vectors, query_vectors, ["query_id"]).selectExpr(
                "query_id", "vec_id", f"{_INNER_PRODUCT} AS score"
            )

        shortlist_size = max(self.nominees, self.k + 1)
        local_top_scores = compute_partial_scores(
            valid_queries,
            partial(
                _select_top_scores, math.ceil(shortlist_size / candidate_block_count)
            ),
        )
        query_window = Window.partitionBy("query_id").orderBy(
            F.desc("partial"), "vec_id"
        )
        shortlist = local_top_scores.withColumn(
            "place", F.row_number().over(query_window)
        )
        initial_top_k = stage(
            self._ranked(
                compute_full_scores(
                    shortlist.where(f"place <= {shortlist_size * self.slices}")
                )
            )
        )

        with_cutoffs = valid_queries.join(
            self._cutoffs(initial_top_k).withColumnRenamed("query_id", "vec_id"),
            "vec_id",
            "left",
        ).selectExpr(
            "vec_id",
            "vector",
            f"nvl(cutoff, {_NO_CUTOFF}) cutoff",
            "nvl(last_id, 0) last_id",
        )
        partial_sums = stage(
            compute_partial_scores(
                with_cutoffs, partial(_select_by_cutoff, self.slices)
            )
            .groupBy("query_id", "vec_id")
            .agg(
                F.expr("sum(partial) AS score"),
                F.expr(f"{self.slices} - count(*) AS unseen"),
            )
        )

        complete_scores = partial_sums.where("unseen = 0").drop("unseen")
        refined_top_k = stage(
            self._ranked(initial_top_k.drop("rank").unionByName(complete_scores))
        )
        cutoffs = self._cutoffs(initial_top_k).join(
            self._cutoffs(refined_top_k).selectExpr("query_id", "cutoff AS raised"),
            "query_id",
        )
        upper_bound = f"DECIMAL(unseen) * (cutoff DIV {self.slices}) + score"
        incomplete_scores = lookup_join(
            partial_sums.where("unseen > 0"),
            Lookup.staged(cutoffs),
            ["query_id"],
            "left",
        )
        rescored = compute_full_scores(
            incomplete_scores.where(f"raised IS NULL OR {upper_bound} >= raised")
        )
        return self._ranked(refined_top_k.drop("rank").unionByName(rescored))

    def _contenders(self, candidates: DataFrame) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per distinct vector, allowing for one self-match."""
        row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        numbered = candidates.withColumn("copy_no", row_number)
        return numbered.where(f"copy_no <= {self.k + 1}").drop("copy_no")

    def _blocks(self, vectors: DataFrame, side: str, block_count: int) -> DataFrame:
        """Return one row per block and ``slice``. Hashing the unique ids keeps blocks balanced."""
        parts = [
            f"filter(vector, (x, i) -> i % {self.slices} = {n})"
            for n in range(self.slices)
        ]
        fields = [name for name in vectors.columns if name != "vector"]
        return (
            vectors.selectExpr(
                *fields, f"posexplode(array({', '.join(parts)})) AS (slice, part)"
            )
            .groupBy(
                F.expr(f"pmod(xxhash64(vec_id), {block_count}) AS {side}_block"),
                "slice",
            )
            .agg(
                F.sort_array(F.collect_list(F.struct(*fields, "part"))).alias(
                    f"{side}_rows"
                )
            )
        )

    def _ranked(self, scores: DataFrame) -> DataFrame:
        """Return the top ``k`` distinct candidates for each query."""
        query_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.dense_rank().over(query_window).alias("rank")
        ranked = scores.select("query_id", rank, "vec_id", "score")
        return ranked.where(f"rank <= {self.k}").distinct()

    def _cutoffs(self, ranked: DataFrame) -> DataFrame:
        """Return the k-th candidate's score and id for each query that has ``k`` candidates."""
        kth_best = ranked.where(f"rank = {self.k}")
        return kth_best.selectExpr("query_id", "score AS cutoff", "vec_id AS last_id")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + DOUBLE(x) * x)"
    return (
        vectors.selectExpr(
            "BIGINT(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
        )
        .where(f"vec_id IS NOT NULL AND {squared_norm} <= {_MAX_SQUARED_NORM}")
        .groupBy("vec_id")
        .agg(F.expr("min(vector) AS vector"))
    )


def _replicate_blocks(blocks: DataFrame, side: str, block_count: int) -> DataFrame:
    """Replicate each block once per block on the other side of the join."""
    return blocks.withColumn(
        f"{side}_block", F.expr(f"explode(sequence(0L, {block_count - 1}))")
    )


def _scan_tiles(choose: CandidateSelector, batches: Batches) -> Batches:
    """Compute each tile's partial scores and yield those ``choose`` selects, minus self-matches."""
    for batch in batches:
        for query_rows, candidate_rows in zip(*batch.columns, strict=True):
            candidate_ids = candidate_rows.values.field("vec_id").to_numpy()
            candidates = _to_matrix(candidate_rows.values.field("part"))
            for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
                queries = query_rows.values[start : start + _QUERY_BATCH_SIZE]
                scores = _inner_products(_to_matrix(queries.field("part")), candidates)
                rows, columns = choose(scores, queries, candidate_ids)
                pairs = {
                    "query_id": queries.field("vec_id").to_numpy()[rows],
                    "vec_id": candidate_ids[columns],
                    "partial": scores[rows, columns],
                }
                yield pa.record_batch(pairs).filter(
                    pairs["query_id"] != pairs["vec_id"]
                )


def _select_top_scores(
    count: int, scores: np.ndarray, *_: object
) -> tuple[np.ndarray, np.ndarray]:
    count = min(count, scores.shape[1])
    columns = np.argpartition(scores, -count, axis=1)[:, -count:]
    return np.repeat(np.arange(len(scores)), count), columns.ravel()


def _select_by_cutoff(
    slices: int, scores: np.ndarray, queries: pa.StructArray, candidate_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter by per-slice cutoff. Ids that lose the tie-break need ``cutoff + 1``, pruning ties."""
    cutoffs, last_ids = (
        queries.field(name).to_numpy() for name in ("cutoff", "last_id")
    )
    rows, columns = np.nonzero(scores >= (cutoffs // slices)[:, None])
    min_scores = cutoffs[rows] + (candidate_ids[columns] > last_ids[rows])
    meets_cutoff = scores[rows, columns] >= -(-min_scores // slices)
    return rows[meets_cutoff], columns[meets_cutoff]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 for speed when it cannot lose precision."""
    width = min(queries.shape[1], candidates.shape[1])
    bound = (
        width
        * int(np.abs(queries).max(initial=0))
        * int(np.abs(candidates).max(initial=0))
    )
    dtype = np.float64 if bound < 2**53 else np.int64
    products = queries[:, :width].astype(dtype) @ candidates[:, :width].astype(dtype).T
    return products.astype(np.int64)
