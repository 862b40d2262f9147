"""Compare top-k threshold search with brute-force pairwise scoring."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_matches_sql, table
from tillbook.llm import queries, sql
from tillbook.llm.top_k import ThresholdSearch, quantise

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_top_k(vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in vectors.items():
        neg_scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(neg_scores)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(results)


def test_nearest_vectors_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus_dir), sql.NEAREST_VECTORS, corpus_dir
    )


@pytest.mark.parametrize("slices", [1, 2, 3])
def test_handles_ties_duplicates_mixed_signs_and_invalid_rows(spark, slices):
    rng = Random(slices)
    values = [[rng.randint(-3, 3) for _ in range(5)] for _ in range(150)]
    values += [[3, 3, 3, 3, 3]] * 60 + [
        [0] * 5,
        [],
        [7],
        [2**30 + 1, 1],
        [2**30 + 3, -1],
    ]
    rng.shuffle(values)
    vectors = dict(enumerate(values, start=-20))
    ignored_rows = [
        (None, [9]),
        (900, None),
        (901, [1, None]),
        (902, [2**40]),
        (0, vectors[0]),
    ]
    df = table(spark, VECTORS_SCHEMA, [*vectors.items(), *ignored_rows])
    search = ThresholdSearch(k=3, slices=slices, nominees=1, block_size=40)
    assert sorted(search.top_k(df, df).collect()) == brute_force_top_k(vectors, 3)


@pytest.mark.parametrize("count", [0, 3, 30])
def test_handles_few_candidates_and_all_negative_scores(spark, count):
    vectors = {n: [n, count - n] if n else [-3, -2] for n in range(count)}
    df = table(spark, VECTORS_SCHEMA, list(vectors.items()))
    search = ThresholdSearch(k=5, nominees=1)
    assert sorted(search.top_k(df, df).collect()) == brute_force_top_k(vectors, 5)


def test_quantise_scales_valid_embeddings_and_nulls_invalid_ones(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")], []]
    df = spark.createDataFrame(pa.table({"embedding": embeddings}))
    actual = df.select(quantise(F.col("embedding"), 256)).collect()
    assert [vector for (vector,) in actual] == [[128, -1], None, None, None, None, []]
