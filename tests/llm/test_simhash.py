"""Compare SimHash near-duplicate groups with a brute-force pairwise search."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import create_documents_df, prose, read_rows
from tillbook.llm import queries
from tillbook.llm.documents import STRETCH
from tillbook.llm.gray_index import GrayIndex
from tillbook.llm.simhash import drop_near_duplicates, fingerprint


def compute_reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(hashes: dict, max_distance: int) -> dict:
    nodes = list(hashes)
    bits = np.array([value % 2**64 for value in hashes.values()], np.uint64)
    close_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return find_reference_components(
        nodes, [(nodes[a], nodes[b]) for a, b in close_pairs]
    )


@given(st.text("aAÉé \t\x0b\x1c\N{NO-BREAK SPACE}", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize("words", [0, 1, 3, 4, 5, 12])
def test_shingles_span_chunk_boundaries(words):
    padded_text = (" " * 2 * STRETCH).join(["", *map(str, range(words))])
    long_word_text = " ".join(str(n) * (STRETCH // 3) for n in range(words))
    for text in (padded_text, long_word_text):
        assert fingerprint(text.encode(), 4) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize(
    "index",
    [
        GrayIndex(4),
        GrayIndex(4, page_size=5),
        GrayIndex(3, root_blocks=2, page_size=64),
        GrayIndex(4, root_blocks=3),
    ],
)
def test_index_components_match_brute_force(spark, request, index):
    if index.page_size == 5:
        request.getfixturevalue("as_if_large")
    rng = Random(index.page_size)
    values = {0, 2**63, 2**64 - 1, *[rng.getrandbits(64) for _ in range(200)]}
    for centre, count in ((0, 40), (2**64 - 1, 40), (rng.getrandbits(64), 900)):
        for _ in range(count):
            flipped_bits = rng.sample(range(64), rng.randint(2, 7))
            values.add(centre ^ sum(2**bit for bit in flipped_bits))
    signed = np.array([*values], np.uint64).view(np.int64).tolist()

    edges = index.spanning_links(
        spark.createDataFrame(pa.table({"fingerprint": signed}))
    ).collect()
    expected = brute_force_groups(
        {value: value for value in signed}, index.max_distance
    )
    assert find_reference_components(signed, edges) == expected


def test_root_blocks_scale_with_corpus_size_unless_configured():
    counts = [0, 10**6, 10**9, 10**11]
    assert [GrayIndex().root_blocks_for(count) for count in counts] == [1, 1, 2, 3]
    assert {GrayIndex(max_distance=0).root_blocks_for(count) for count in counts} == {1}
    assert {GrayIndex(root_blocks=2).root_blocks_for(count) for count in counts} == {2}


def test_dense_cluster_has_bounded_edge_count(spark):
    dense_df = spark.range(2_000).toDF("fingerprint")
    assert GrayIndex().spanning_links(dense_df).count() <= 5 * 2_000


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    hashes = {
        doc["doc_id"]: fingerprint(doc["text"].encode(), 4) % 2**64 for doc in docs
    }
    groups = brute_force_groups(hashes, 4)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id]) for doc_id, value in hashes.items()
    ]
    assert sorted(queries.near_duplicate_groups(spark, corpus_dir).collect()) == sorted(
        expected
    )


def test_deduplicates_edge_case_rows(spark):
    text = prose(Random(0), 100_000)
    rows = [
        (1, None),
        (2, " "),
        (4, text),
        (3, f"{text} and more"),
        (5, "Two words"),
        (7, "alone"),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (None, "two\nWORDS"), (None, "nameless"), (7, "alone")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "3",
        "5",
        "7",
        "None",
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
