"""Build, read and write WARC 1.1 records (ISO 28500).

Each record is a row with two binary columns. ``header`` holds everything before the payload: the
WARC fields and any HTTP header. ``payload`` holds the body, which is empty for revisit records.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.llm.documents import text_or_empty
from tillbook.llm.workers import Batches, map_batches

RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 * 1024**2


def build_page_records(
    pages: DataFrame, crawled_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build a WARC record per ``(page_id, url, html)`` row, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    a response record and the others get revisit records that refer to it. Null html is treated as
    empty, a null url becomes ``about:blank``, and null ids sort first. Duplicate rows produce
    identical records. Empty input produces no records.
    """
    date = crawled_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(
        F.struct("page_id", _encode_uri(F.col("url")).alias("uri")).alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    originals = Lookup.staged(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.expr("max(page) AS original"), F.expr("count(*) AS copies"))
        .where("copies > 1")
    )

    def build_record_id(page_column: str) -> Column:
        return F.format_string(
            f"<urn:crawl:{date}:page:%s>", F.col(f"{page_column}.page_id")
        )

    is_revisit = F.expr("coalesce(original <> page, FALSE)")
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    warc_header = _build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": build_record_id("page"),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("page.uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header) + F.length(stored_payload),
        },
    )
    return lookup_join(
        captures, originals, ["digest"], "left", matches="copies"
    ).select(
        F.concat(warc_header, http_header).cast("binary").alias("header"),
        stored_payload.alias("payload"),
    )


def warc_field(name: str) -> Column:
    """Return the value of a record's WARC header field, or null if missing or empty."""
    return _extract_header_field(name, block=0)


def http_field(name: str) -> Column:
    """Return the value of a record's HTTP header field, or null if missing or empty."""
    return _extract_header_field(name, block=1)


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a :func:`build_page_records` record id, or null if it has none."""
    return F.regexp_extract(record_id, r":page:(-?\d+)>$", 1).try_cast("long")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write one gzipped WARC file per partition to a new directory."""
    contents = records.select(F.concat("header", "payload").cast("string"))
    contents.write.text(path, compression="gzip", lineSep=RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. A corrupt file fails the job.

    Each task holds one raw file in memory and decompresses it record by record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, _parse_files, "header binary, payload binary")


def _encode_uri(url: Column) -> Column:
    """Percent-encode the URL characters that would break a header line."""
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _extract_header_field(name: str, block: int) -> Column:
    lines = F.split_part(
        F.col("header").cast("string"), F.lit("\r\n\r\n"), F.lit(block + 1)
    )
    return F.nullif(
        F.regexp_extract(lines, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _parse_files(batches: Batches) -> Batches:
    records, size = [], 0
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            stream = io.BytesIO(raw_bytes := content.as_py())
            decompressed = (
                gzip.open(stream) if raw_bytes.startswith(_GZIP_MAGIC) else stream
            )
            for header, payload in _parse_records(decompressed, path.as_py()):
                records.append({"header": header, "payload": payload})
                if (size := size + len(header) + len(payload)) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, size = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline():
        if not (warc_header := line).startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a WARC record, found {line[:40]!r}")
        while line.strip():
            warc_header += (line := stream.readline())
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{path}: a WARC record is cut short or has the wrong length"
            )
        is_http = re.search(rb"(?im)^Content-Type:[ \t]*application/http", warc_header)
        payload_start = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        yield warc_header + block[:payload_start], block[payload_start:]
