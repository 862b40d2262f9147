"""Tests for source mixing against a sequential weighted fair queuing simulation."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, read_rows
from tillbook.llm import queries
from tillbook.llm.documents import document_key
from tillbook.llm.mixing import MixtureConfig, mix_documents, mix_in_order, plan_mixture


def compute_expected_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: rank % 3 + 1 for rank, name in enumerate(sources)}
    targets = {}
    while weights:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if weight * rate > 3 * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(weights.pop(name) * rate, 3 * sizes[name])
    return targets


def simulate_three_epochs(queue: list, target: float, tolerance: float) -> list:
    """Return ``((doc_id, size), cumulative_tokens)`` pairs in scheduling order.

    Long documents that overshoot the target are deferred to the end of the epoch, shortest first.
    """
    scheduled = []
    for _ in range(3):
        total = sum(size for _, size in scheduled)
        deferred = []
        for doc_id, size in queue:
            should_defer = (
                total := total + size
            ) > target and size > tolerance * target
            (deferred if should_defer else scheduled).append((doc_id, size))
        scheduled += sorted(deferred, key=lambda doc: doc[1])
    return list(zip(scheduled, accumulate(size for _, size in scheduled), strict=True))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tolerance", [0.005, 1_000])
def test_order_matches_weighted_fair_queuing(spark, tolerance):
    random = Random(0)
    sources = (
        ["hot"] * 90
        + ["b"] * 20
        + [None] * 9
        + ["", "\N{TEDDY BEAR}", "\N{FULLWIDTH TILDE}"]
    )
    rows = [
        (n, "w\x0b" * random.randint(1, 40), source) for n, source in enumerate(sources)
    ]
    docs = create_documents_df(
        spark, [*rows, (500, None, "silent"), (501, " ", "silent")]
    )
    queues = defaultdict(list)
    for doc in docs.orderBy(F.xxhash64(F.lit(0), document_key())).collect():
        queues[doc.source].append((doc.doc_id, len((doc.text or "").split())))
    sizes = {source: sum(size for _, size in queue) for source, queue in queues.items()}
    plan = plan_mixture(
        docs, replace(queries.MIXTURE_CONFIG, tolerance=tolerance)
    ).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx(compute_expected_targets(sizes))

    candidates = sorted(
        (cumulative_tokens / targets[source], source is not None, source, doc_id, size)
        for source, queue in queues.items()
        if targets[source]
        for (doc_id, size), cumulative_tokens in simulate_three_epochs(
            queue, targets[source], tolerance
        )
    )
    expected_positions = {row.doc_id: [] for row in plan}
    total_tokens = 0
    for *_, doc_id, size in candidates:
        if (total_tokens := total_tokens + size) <= sum(sizes.values()):
            expected_positions[doc_id].append(total_tokens - size)
    assert {row.doc_id: row.positions for row in plan} == expected_positions


def test_sampled_source_sizes_approximate_targets(spark, corpus_dir):
    sizes, sampled_sizes = Counter(), Counter()
    for doc in read_rows(corpus_dir, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    rows = queries.source_mixture(spark, corpus_dir).collect()
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=max(row.size for row in rows))
    for source, target in targets.items():
        dropped_sizes = [
            row.size for row in rows if row.source == source and not row.taken
        ]
        assert abs(sampled_sizes[source] - target) <= max(
            0.02 * target, min(dropped_sizes, default=0)
        )


def test_long_document_does_not_block_its_source(spark):
    rows = [
        (n, "w " * (5_000 if n % 10 == 0 else 4), "ab"[n // 200]) for n in range(400)
    ]
    plan_df = plan_mixture(
        create_documents_df(spark, rows), MixtureConfig(budget_share=0.005)
    )
    totals = (
        plan_df.groupBy("source", "target")
        .agg(F.expr("sum(size * size(positions))"))
        .collect()
    )
    assert [words for *_, words in totals] == pytest.approx(
        [row.target for row in totals], abs=4
    )


def test_every_output_prefix_has_target_proportions(spark):
    docs = create_documents_df(
        spark, [(n, "two words", "ab"[n % 2]) for n in range(80)]
    )
    mixed_rows = mix_in_order(docs, MixtureConfig("IF(source = 'a', 3, 1)")).collect()
    assert [row.position for row in mixed_rows] == list(range(0, 160, 2))
    source_a_counts = accumulate(row.source == "a" for row in mixed_rows)
    assert all(
        abs(count - 0.75 * length) <= 1
        for length, count in enumerate(source_a_counts, 1)
    )


def test_upsampling_preserves_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 200_000, None),
        (3, "d", "unwanted"),
    ]
    docs = create_documents_df(spark, rows)
    mixed_df = mix_documents(
        docs, MixtureConfig("IF(source = 'unwanted', NULL, 1)", 5, max_epochs=2)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(rows[:3] * 2)


def test_handles_empty_input(spark):
    assert (
        mix_documents(create_documents_df(spark, []), queries.MIXTURE_CONFIG).collect()
        == []
    )
