"""Tests for WARC file and archive round trips, using synthetic pages and simulated corruption."""

import gzip
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import assert_matches_sql, table
from tillbook.llm import queries, sql
from tillbook.llm.archive import read_archive, write_archive
from tillbook.llm.warc import build_page_records, read_warc_files, write_warc_files

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
NOON = datetime(2025, 4, 1, 12, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    (-1, "http://a.example/", LARGE),
    (9, None, LARGE),
    (2, "a\r\nWARC-Type: x", LARGE),
]
EDGE_CASE_PAGES += [
    (3, "", SMALL),
    (4, "", SMALL),
    (5, "", None),
    (6, "", "\r\n\r\nWARC/1.1" * 90_000),
]


def test_archived_pages_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.archived_pages(spark, corpus_dir), sql.ARCHIVED_PAGES, corpus_dir
    )


def test_only_large_duplicates_become_revisit_records(spark, tmp_path):
    table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = {
        row.page_id: row
        for row in queries.archived_pages(spark, str(tmp_path)).collect()
    }
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 9) if page_id in (-1, 2) else ("response", None)
        assert actual[page_id] == (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            *type_and_ref,
        )


@pytest.mark.usefixtures("as_if_large")
def test_round_trip_preserves_bytes_and_deduplicates_payloads(spark, tmp_path):
    pages_df = table(
        spark, PAGES_SCHEMA, [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[1], (None, None, None)]
    )
    write_warc_files(
        build_page_records(pages_df, NOON), warc_dir := str(tmp_path / "files")
    )
    external_record = b"WARC/1.0\r\nwarc-type:resource\r\ncontent-length:  3\r\n\r\n\xff\x00\n\r\n\r\n"
    (tmp_path / "files/foreign.warc.gz").write_bytes(gzip.compress(external_record) * 2)
    write_archive(
        read_warc_files(spark, warc_dir), archive_dir := str(tmp_path / "archive")
    )

    records = Counter(
        bytes(row.record) for row in read_archive(spark, archive_dir).collect()
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("files/*.gz")
    )
    assert records.total() == 11 and sum(map(len, records.elements())) == len(content)
    assert all(content.count(record) == count for record, count in records.items())
    payloads = pq.read_table(f"{archive_dir}/payloads")["payload"].to_pylist()
    assert len(payloads) == len(set(payloads)) == 5


def test_corrupt_or_truncated_input_raises(spark, tmp_path):
    valid_dir = str(tmp_path / "sound")
    corrupt_dir = str(tmp_path / "damaged")
    write_archive(
        build_page_records(table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:1]), NOON),
        valid_dir,
    )
    spark.read.parquet(f"{valid_dir}/headers").write.parquet(f"{corrupt_dir}/headers")
    corrupt_df = spark.read.parquet(f"{valid_dir}/payloads").selectExpr(
        "address", "X'00' AS payload"
    )
    corrupt_df.write.parquet(f"{corrupt_dir}/payloads")
    with pytest.raises(PySparkException, match="missing or damaged"):
        read_archive(spark, corrupt_dir).collect()

    (tmp_path / "short.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(PySparkException, match="cut short"):
        read_warc_files(spark, str(tmp_path / "short.warc")).collect()


def test_handles_empty_input(spark, tmp_path):
    write_archive(
        build_page_records(table(spark, PAGES_SCHEMA, []), NOON),
        str(tmp_path / "archive"),
    )
    assert read_archive(spark, str(tmp_path / "archive")).collect() == []
