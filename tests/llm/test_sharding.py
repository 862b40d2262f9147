"""Compare shard assignment with a sequential consistent hashing reference implementation."""

from bisect import bisect_left
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from tests.llm.corpus import create_documents_df, read_rows
from tillbook.llm import queries
from tillbook.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.usefixtures("as_if_large")
def test_overflow_goes_to_next_shard_on_ring(spark):
    ring = sorted(
        spark.sql(
            """SELECT shiftrightunsigned(xxhash64(shard, node), 1), shard
               FROM explode(sequence(0, 3)) AS a(shard), LATERAL explode(array(1, 2, 3)) b(node)"""
        ).collect()
    )
    keys_df = spark.range(200).selectExpr(
        "xxhash64('turn', id) AS turn",
        "shiftrightunsigned(xxhash64(id), 1) AS position",
        "id",
    )
    pending, loads, expected = sorted(keys_df.collect()), Counter(), {}
    while pending:
        nodes = [node for node in ring if loads[node.shard] < 50]
        for key in pending:
            shard = nodes[bisect_left(nodes, (key.position,)) % len(nodes)].shard
            if loads[shard] < 50:
                expected[key.id] = (shard, loads[shard])
                loads[shard] += 1
        pending = [key for key in pending if key.id not in expected]

    actual = assign_shards(keys_df, 4, "id", virtual_nodes=3).collect()
    assert {row.id: (row.shard, row.slot) for row in actual} == expected


def test_adding_shard_moves_few_rows_and_keeps_load_within_slack(spark):
    keys_df = spark.range(9_000)
    before, after = (
        dict(
            assign_shards(keys_df, num_shards, "id", slack=0.05)
            .select("id", "shard")
            .collect()
        )
        for num_shards in (8, 9)
    )
    assert max(Counter(after.values()).values()) <= 1_050
    assert sum(
        after[key] not in (shard, 8) for key, shard in before.items()
    ) < 0.03 * len(before)


def test_writes_balanced_shards_for_edge_case_rows(spark, tmp_path):
    rows = (
        [(7, "hot")] * 8
        + [(None, None)] * 2
        + [(n, "long " * 50_000 * n) for n in range(3)]
    )
    docs_df = create_documents_df(spark, rows).selectExpr("*", "'old' AS Shard")
    sharded_df = assign_shards(docs_df, 3)
    assert sharded_df.columns == [*docs_df.columns[:-1], "shard", "slot"]

    write_shards(sharded_df, path := str(tmp_path / "shards"))
    written_rows = spark.read.parquet(path).collect()
    assert_balanced_and_contiguous(written_rows, 3)
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    assert_balanced_and_contiguous(
        assign_shards(spark.range(count), 5, "id").collect(), 5
    )


def test_document_shards_are_balanced_and_preserve_text(spark, corpus_dir):
    rows = queries.document_shards(spark, corpus_dir).collect()
    assert_balanced_and_contiguous(rows, 8)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(corpus_dir, "documents")
    }
    expected = {doc_id: (len(text) + 1, crc32(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
