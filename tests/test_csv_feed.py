"""Test reading CSV files from disk. All content, valid or malformed, is synthetic."""

import csv
import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.samples import BYTE_ORDER_MARK, HEADER
from tillbook import clean_with_report, load_csv
from tillbook.schemas import CSV_LINES, FILE_CHECKS, RAW_FIELDS
from tillbook.sources import csv_feed, csv_lines

LINE = "1,2025-01-02,C1,Male,30,Toys,2,10,20"
FIELDS = tuple(LINE.split(","))


def records(spark, path) -> list[tuple]:
    feed_df = csv_feed.read_delivery(spark, str(path)).as_feed()
    return [
        tuple(row) for row in feed_df.orderBy("src_seq").select(*RAW_FIELDS).collect()
    ]


def reverse_fields(line: str) -> str:
    return ",".join(reversed(line.split(",")))


def test_file_format_variants_produce_same_records(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(f"{HEADER}\n{LINE}")
    (tmp_path / "windows.csv").write_bytes(
        f"{BYTE_ORDER_MARK}{HEADER}\r\n\r\n{LINE}\r\n".encode()
    )
    (tmp_path / "extra.csv").write_text(
        f'Note,{reverse_fields(HEADER)}\n"a,b",{reverse_fields(LINE)}\n'
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"\n{HEADER}\n{LINE}\n".encode())
    )
    assert records(spark, tmp_path) == [FIELDS] * 4
    assert records(spark, tmp_path / "p*.csv") == [FIELDS]


def test_parses_quotes_null_markers_and_short_records(spark, tmp_path):
    (tmp_path / "shop.csv").write_text(
        f'{HEADER}\n"1", 2 ,"NA",a\\,"","12"" Vinyl, used"\n'
    )
    assert records(spark, tmp_path) == [
        ("1", " 2 ", None, "a\\", None, '12" Vinyl, used', None, None, None)
    ]


def test_parses_quoted_multiline_fields(spark, tmp_path):
    multiline_record = LINE.replace("Toys", '" Toys,\n""Games"""')
    (tmp_path / "shop.csv").write_text(
        f"{HEADER}\n{multiline_record}\n\n,,,,,,,,\n{LINE}\n"
    )
    assert records(spark, tmp_path) == [
        (*FIELDS[:5], ' Toys,\n"Games"', *FIELDS[6:]),
        (None,) * 9,
        FIELDS,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_records_spanning_input_splits_round_trip(spark, tmp_path, request):
    rng = random.Random(0)
    tokens = ["a", ",", '"', "\n", "\r\n", "\r", " ", HEADER]
    expected = [
        (
            str(n),
            *["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in FIELDS[1:]],
        )
        for n in range(150)
    ]
    with open(tmp_path / "b.csv", "w", newline="") as file:
        csv.writer(file).writerows([HEADER.split(","), *expected])
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{LINE}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5_000)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    assert records(spark, tmp_path) == [FIELDS, *expected]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_sparse_multiline_records_materialise_input_once(
    spark, tmp_path, monkeypatch, quoting
):
    labels = {61: "Toys\n", 62: '\n"\n', 500: "Long" + "\nlabel" * 150}
    expected = [
        (str(n), *FIELDS[1:5], labels.get(n, "Toys"), *FIELDS[6:]) for n in range(1_000)
    ]
    with open(tmp_path / "shop.csv", "w", newline="") as file:
        csv.writer(file, quoting=quoting).writerows([HEADER.split(","), *expected])
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert records(spark, tmp_path) == expected
    assert sum(count >= len(expected) for count in row_counts) == 1


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    lines = [
        LINE.replace("Toys", label)
        for label in ('12" Vinyl', '"Two\nLines"', '7" Vinyl')
    ]
    (tmp_path / "shop.csv").write_text("\n".join([HEADER, *lines]))
    labels = [fields[5] for fields in records(spark, tmp_path)]
    assert labels == ['12" Vinyl', "Two\nLines", '7" Vinyl']


@pytest.mark.parametrize("note", ["x", '"x\ny"'])
def test_validates_field_count_in_wide_files(spark, tmp_path, note):
    header = "".join(f"Note {n}," for n in range(60)) + reverse_fields(HEADER)
    line = f"{note}," * 60 + reverse_fields(LINE)
    for name, suffix in {"fits.csv": "", "field.csv": ",x", "comma.csv": ","}.items():
        (tmp_path / name).write_text(f"{header}\n{line}{suffix}\n")
    assert records(spark, tmp_path) == [FIELDS]


def test_preserves_record_order_across_input_splits(spark, tmp_path, request):
    lines = [f"{txn_id}{LINE[1:]}" for txn_id in range(400)]
    (tmp_path / "large.csv").write_text("\n".join([HEADER, *lines]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1_500)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    assert csv_lines.scan_files(spark.read, str(tmp_path)).rdd.getNumPartitions() > 8
    assert [int(fields[0]) for fields in records(spark, tmp_path)] == list(range(400))


def test_repeated_headers_remain_records_when_split_size_changes(
    spark, tmp_path, request
):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *[LINE] * 200]))
    (tmp_path / "b.csv").write_text("\n".join([HEADER, *[LINE] * 30] * 3))
    delivery = csv_feed.read_delivery(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1_500)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    assert dict(delivery.records.groupBy("age").count().collect()) == {
        "30": 290,
        "Age": 2,
    }


def test_rejected_files_are_reported_without_blocking_valid_files(
    store, tmp_path, caplog
):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{LINE}\n")
    (tmp_path / "b.csv").write_text(f"{HEADER}\n")
    (tmp_path / "c.csv").write_text(f"{HEADER}\n{LINE}\n{LINE},surplus\n")
    (tmp_path / "d.csv").write_text(f"{HEADER.replace('Age', 'age')}\n{LINE}\n")
    (tmp_path / "e.csv").write_text(f'{HEADER}\n{LINE}\n1,"never closed\n{LINE}\n')
    (tmp_path / "f.csv").write_text("")
    (tmp_path / "_g.csv").write_text(f"{HEADER}\n{LINE}\n")
    for index in range(10):
        (tmp_path / f"h{index}.csv").write_text("\n")

    assert load_csv(str(tmp_path), store, with_report=False).rows_inserted == 1
    statuses = {
        Path(row.file_name).stem: row.status
        for row in store.file_checks.read().collect()
    }
    assert statuses == {f"h{index}": "empty" for index in range(10)} | {
        "a": "ok",
        "b": "empty",
        "c": "malformed",
        "d": "missing_columns",
        "e": "unclosed_quote",
        "f": "empty",
        "_g": "hidden",
    }
    assert (
        caplog.text.count("Refused ") == 16
        and "d.csv: missing_columns (Age)" in caplog.text
    )


def test_deduplication_compares_extra_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER},Till,Note\n{LINE},1,\n{LINE},,1\n{LINE},NA,\n"
    )
    (tmp_path / "b.csv").write_text(f"Note,{HEADER}\n1,{LINE}\n")
    (tmp_path / "c.csv").write_text(f"{HEADER}\n{LINE}\n")
    feed_df = csv_feed.read_delivery(spark, str(tmp_path)).as_feed()
    assert clean_with_report(feed_df).report.first().duplicate_rows_dropped == 2


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        records(spark, tmp_path / "nowhere")


@pytest.mark.parametrize("content", ["", HEADER])
def test_input_without_records_raises(spark, tmp_path, content):
    (tmp_path / "shop.csv").write_text(content)
    with pytest.raises(ValueError, match="No records"):
        records(spark, tmp_path)


def test_first_non_blank_line_is_always_the_header(spark):
    files = {
        "blank": [(1, None), (2, " ")],
        "copied": [(1, HEADER), (1, HEADER), (2, LINE.replace("Toys", "Age"))],
        "headless": [(3, HEADER), (2, LINE), (1, None)],
        "partial": [(1, '"Age",Age,Dates,'), (2, "Date,b,c,d"), (3, "a,b,c,d,e")],
        "unnumbered": [(1, HEADER), (2, "a"), (None, "b,c"), (None, "a")],
        None: [(1, f"Note,{HEADER}"), (2, LINE)],
    }
    lines = [(name, *line) for name, content in files.items() for line in content]
    checks_df = csv_feed.inspect_files(spark.createDataFrame(lines, CSV_LINES))
    assert {
        name: rest for name, *rest in checks_df.select(FILE_CHECKS.names).collect()
    } == {
        "blank": ["empty", 0, 0, HEADER, 0],
        "copied": ["ok", 2, 0, "", 0],
        "headless": ["missing_columns", 1, 0, HEADER, 9],
        "partial": ["malformed", 2, 1, HEADER.replace("Age,", ""), 2],
        "unnumbered": ["malformed", 3, 2, HEADER, 1],
        None: ["ok", 1, 0, "", 1],
    }


def test_detects_header_and_counts_duplicates_across_splits(spark):
    parts_and_splits = [
        (1, 0, HEADER),
        (0, 90, reverse_fields(HEADER)),
        (0, 8, HEADER),
        (0, 0, ""),
    ]
    scanned_df = spark.createDataFrame(
        parts_and_splits, "part INT, split LONG, value STRING"
    )
    lines_df = csv_lines.number_lines(
        scanned_df.selectExpr("*", "'shop.csv' AS file_name")
    )
    [row] = csv_feed.inspect_files(lines_df).collect()
    assert (row.status, row.record_count) == ("ok", 2)
    assert (row.header.line_no.split, row.header.line_text, row.header.copies) == (
        8,
        HEADER,
        2,
    )
