"""Read CSV files as *lines*: rows of ``file_name``, ``line_text`` and a ``line_no`` in file order.

Spark's CSV reader applies one column order to all files and drops extra fields. Reading raw lines
defers parsing to :mod:`~tillbook.sources.csv_feed` while still splitting large files across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage, stage_with_count

Reader = DataFrameReader | DataStreamReader
Scan = Callable[[Reader, str], DataFrame]

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
# Line flags are packed into bitmaps of 64-bit words, one bit per line.
_WORD_INDEX_SQL = "shiftright(line_no.row, 6)"
_BIT_MASK_SQL = "shiftleft(1L, INT(line_no.row & 63))"


def scan_files(reader: Reader, path: str) -> DataFrame:
    """Scan regular files, using the full path as ``file_name``. Byte-order marks are dropped."""
    return _locate(reader.text(path, lineSep="\n"), "_metadata.file_path")


def scan_parts(reader: Reader, path: str) -> DataFrame:
    """Scan files stored as folders of part files, as written by :func:`write_part_files`."""
    scanned = reader.schema("value STRING, file_name STRING").text(path, lineSep="\n")
    part_sql = "INT(substring_index(substring(_metadata.file_name, 6), '-', 1))"
    return _locate(scanned, "coalesce(file_name, '')", part_sql)


def read_lines(spark: SparkSession, path: str, scan: Scan = scan_files) -> DataFrame:
    """Read lines from the file, folder or glob pattern at ``path``, which must exist."""
    try:
        return number_lines(scan(spark.read, path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No input at {path}") from error
        raise


def number_lines(scanned: DataFrame) -> DataFrame:
    """Convert scanned rows, which must be in scan order, to numbered lines with a ``line_end``.

    Line numbers are only comparable within one pass. If the executor count changes, the next pass
    may split the files differently and assign different numbers, though in the same order.
    """
    return scanned.selectExpr(
        "file_name",
        "struct(part, split, monotonically_increasing_id() AS row) AS line_no",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        r"IF(endswith(value, '\r'), '\r\n', '\n') AS line_end",
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field.

    Only a quote at the start of a field opens a quoted field, so ``12" Vinyl`` does not.
    """
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES_PATTERN)


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record with line breaks in quoted fields into a single row.

    Lines are staged once to keep their numbers stable. Only lines that need merging are shuffled.
    A record with an unclosed quote is left unmerged.
    """
    staged_lines = stage(lines, compression="zstd")
    line_map = stage(_map_lines_to_records(_find_line_ranges(staged_lines)))
    word_no = F.expr(f"{_WORD_INDEX_SQL} AS word_no")
    bitmaps = Lookup.staged(
        line_map.groupBy(word_no).agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS parts"))
    )
    flagged = lookup_join(
        staged_lines.select("*", word_no), bitmaps, ["word_no"], "left"
    )
    flagged = flagged if bitmaps.small else stage(flagged, compression="zstd")
    is_multiline = F.expr(f"coalesce(parts, 0) & {_BIT_MASK_SQL} <> 0")
    fragment_sql = "struct(line_no, line_text || IF(ends_inside, line_end, '') AS text)"
    merged = stage(
        flagged.where(is_multiline)
        .join(line_map.hint("merge"), ["file_name", "line_no"])
        .groupBy("file_name", "record")
        .agg(
            F.expr("min(line_no) AS line_no"),
            F.expr(
                f"array_join(sort_array(collect_list({fragment_sql})).text, '') AS line_text"
            ),
            F.expr("max_by(line_end, line_no) AS line_end"),
        )
        .select(lines.columns)
    )
    return flagged.where(~is_multiline).select(lines.columns).union(merged)


def _find_line_ranges(lines: DataFrame) -> DataFrame:
    """Find ranges (``line_no`` to ``last_row``) where only the first line can change quote state.

    ``ends_stretch`` flags a line that ends outside quotes regardless of its starting state. It only
    has an effect if a line with an odd quote count (``is_odd``) occurred since the last such line.
    """
    line = F.col("line_text")
    bit = F.expr(_BIT_MASK_SQL)
    may_end_quoted = ends_inside_quotes(line) | ends_inside_quotes(
        F.concat(F.lit('"'), line)
    )
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    bitmaps = lines.groupBy(
        "file_name", "line_no.part", "line_no.split", F.expr(_WORD_INDEX_SQL)
    ).agg(
        F.expr("min(line_no.row) AS first_row"),
        F.expr("max(line_no.row) AS last_row"),
        F.bit_or(F.when(line.contains('"') & ~may_end_quoted, bit).otherwise(0)).alias(
            "ends"
        ),
        F.bit_or(F.when(quote_count % 2 == 1, bit).otherwise(0)).alias("odd"),
    )
    prior_mask = "~shiftleft(-1L, INT(n & 63))"
    range_starts_sql = f"""filter(sequence(first_row, last_row), n ->
        n = first_row OR getbit(odd, INT(n & 63)) = 1
        OR getbit(ends, INT(n & 63)) = 1 AND (odd & ~ends & {prior_mask}) >= (ends & {prior_mask}))"""
    return (
        bitmaps.withColumn("starts", F.expr(range_starts_sql))
        .selectExpr("*", "posexplode(starts) AS (place, row)")
        .selectExpr(
            "file_name",
            "struct(part, split, row) AS line_no",
            "coalesce(get(starts, place + 1) - 1, last_row) AS last_row",
            "INT(getbit(ends, INT(row & 63))) AS ends_stretch",
            "INT(getbit(odd, INT(row & 63))) AS is_odd",
        )
    )


def _map_lines_to_records(line_ranges: DataFrame) -> DataFrame:
    """Map each line number in a complete multiline record to its ``record`` key.

    Within a segment (``stretch``), each line with an odd quote count opens or closes a record.
    Running counts identify segments and records, so a large file stays distributed across tasks.
    """
    line_ranges, range_count = stage_with_count(line_ranges)
    segments = stage(
        OrderedGroups(line_ranges, ["file_name"], ["line_no"], range_count)
        .calculate({"stretch": F.col("ends_stretch")})
        .withColumn("stretch", F.expr("stretch - ends_stretch"))
    )
    record_ranges = stage(
        OrderedGroups(segments, ["file_name", "stretch"], ["line_no"], range_count)
        .calculate({"odd_lines": F.col("is_odd")})
        .selectExpr(
            "file_name",
            "line_no",
            "last_row",
            "struct(stretch, (odd_lines - is_odd) DIV 2 AS place) AS record",
            "(odd_lines - is_odd) % 2 = 1 AS starts_inside",
            "odd_lines % 2 = 1 AND ends_stretch = 0 AS ends_inside",
        )
        .where("starts_inside OR ends_inside")
    )
    row_numbers_sql = "sequence(line_no.row, IF(ends_inside, last_row, line_no.row))"
    return (
        record_ranges.join(
            record_ranges.where("NOT ends_inside"), ["file_name", "record"], "left_semi"
        )
        .withColumn("row", F.explode(F.expr(row_numbers_sql)))
        .selectExpr(
            "file_name",
            "struct(line_no.part, line_no.split, row) line_no",
            "record",
            "ends_inside",
        )
    )


def strip_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Remove the byte-order mark, if any, from each file's first line in a table of lines."""
    bom_lines = Lookup.staged(
        lines.groupBy("file_name")
        .agg(
            F.expr("min(line_no) AS first_line"),
            F.expr(
                f"min(line_no) FILTER (WHERE line_text LIKE '{_BYTE_ORDER_MARK}%') AS marked"
            ),
        )
        .where("marked = first_line")
        .drop("first_line")
    )
    return lookup_join(lines, bom_lines, ["file_name"], "left").selectExpr(
        "file_name",
        "line_no",
        "IF(line_no = marked, substring(line_text, 2), line_text) line_text",
    )


def write_part_files(
    lines: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write lines as text files, partitioned by ``partition_by`` and ``file_name``.

    Each file becomes a folder of ordered part files, so a large file can be written in parallel.
    """
    sort_keys = [*partition_by, "file_name", "line_no"]
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_lines.drop("line_no").write.partitionBy(*partition_by, "file_name").text(
        folder
    )


def _locate(scanned: DataFrame, file_name_sql: str, part_sql: str = "0") -> DataFrame:
    return scanned.selectExpr(
        f"{file_name_sql} AS file_name",
        f"{part_sql} AS part",
        "_metadata.file_block_start split",
        "value",
    )
