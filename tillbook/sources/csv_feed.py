"""Validate and parse the shops' CSV files, mapping columns by each file's own header.

Files are read twice and never copied. The first pass detects each file's header and validates its
structure; the second extracts fields from the accepted files. Only files with line breaks inside
quoted fields need additional passes, which merge their lines into records.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.cluster.files import HadoopFileSystem
from tillbook.cluster.joins import Lookup, fits_broadcast, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage_with_metrics
from tillbook.functions.literals import create_dataframe
from tillbook.functions.parsing import missing_to_null
from tillbook.rules import MISSING_MARKERS
from tillbook.schemas import CSV_HEADERS, FILE_CHECKS, RAW_FIELDS
from tillbook.sources.csv_lines import (
    Scan,
    ends_inside_quotes,
    merge_multiline_records,
    read_lines,
    scan_files,
)

log = logging.getLogger(__name__)

ACCEPTED = "ok"

_REQUIRED_HEADERS_SQL = "array({})".format(
    ", ".join(f"'{header}'" for header in CSV_HEADERS)
)
_HAS_ALL_REQUIRED_HEADERS = " AND ".join(
    f"contains(line_text, '{header}')" for header in CSV_HEADERS
)
_HAS_ANY_REQUIRED_HEADER = " OR ".join(
    f"contains(line_text, '{header}')" for header in CSV_HEADERS
)
_HAS_CONTENT = r"line_text RLIKE '[^ \t]'"
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Splits a line into fields without removing their quotes.
_SPLIT_FIELDS_SQL = f"""IF(contains(line_text, '"'),
                 regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}'),
                 split(line_text, ','))"""
# Numeric sort key encoding a record's file, part, split offset and row number within the task.
# Unlike a file name it is fixed-width, so deduplication can use hash aggregation instead of a sort.
_FEED_ORDER_SQL = """CAST((file_no * 100000 + line_no.part) * 1E23BD + line_no.split * 1E10BD
                      + (line_no.row & shiftleft(1L, 33) - 1) AS DECIMAL(38))"""


@dataclass(frozen=True)
class CsvDelivery:
    """Parsed ``records`` from the accepted files and validation ``checks`` for all files."""

    records: DataFrame
    checks: DataFrame
    accepted_files: int
    refused_files: int

    @classmethod
    def from_lines(
        cls, lines: DataFrame, missing_markers: Sequence[str] = MISSING_MARKERS
    ) -> "CsvDelivery":
        """Validate the files eagerly and extract their records lazily.

        Line breaks inside quotes are part of the field. A file that ends inside a quoted field is
        rejected with status ``unclosed_quote``.
        """
        layouts, counts = _stage_layouts(inspect_files(lines))
        if counts["unclosed_files"]:
            files = Lookup.of(layouts.select("file_name", "has_open_quote"))
            flagged = lookup_join(
                lines, files.where("has_open_quote"), ["file_name"], "left"
            )
            merged = merge_multiline_records(
                flagged.where("has_open_quote").select(lines.columns)
            )
            other_lines = flagged.where("has_open_quote IS NULL").select(lines.columns)
            file_count = counts["accepted_files"] + counts["refused_files"]
            lines = (
                other_lines.union(merged)
                if counts["unclosed_files"] < file_count
                else merged
            )
            single_line_layouts = layouts.where("NOT has_open_quote")
            layouts, counts = _stage_layouts(
                single_line_layouts.union(inspect_files(merged))
            )
        accepted_count = counts["accepted_files"]
        rejected_count = counts["refused_files"]
        records = _extract_fields(
            _select_record_lines(lines, layouts, counts), missing_markers
        )
        return cls(
            records, layouts.select(FILE_CHECKS.names), accepted_count, rejected_count
        )

    def as_feed(self, *additional_columns: str) -> DataFrame:
        """Return the records as one feed, with ``src_seq`` ordering them by file name and line.

        Includes ``extra_fields`` so that records differing in an extra column are not deduplicated.
        """
        fields = [*RAW_FIELDS, "extra_fields", *additional_columns]
        return self.records.selectExpr(f"{_FEED_ORDER_SQL} AS src_seq", *fields)

    def refusals(self) -> Iterator[str]:
        """Yield the name and rejection reason of each rejected file."""
        if self.refused_files:
            rejected = self.checks.where(F.col("status") != ACCEPTED)
            for check in rejected.toLocalIterator():
                detail = f" ({check.missing_columns})" * (
                    check.status == "missing_columns"
                )
                yield f"{check.file_name}: {check.status}{detail}"


def check_delivery(
    spark: SparkSession,
    path: str,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    scan: Scan = scan_files,
) -> CsvDelivery:
    """Validate every CSV file at ``path``, a file, folder or glob pattern that must exist.

    Zero-byte files get status ``empty``. Files named ``_*`` or ``.*`` are skipped as ``hidden``.
    """
    delivery = CsvDelivery.from_lines(read_lines(spark, path, scan), missing_markers)
    skipped = [
        {"file_name": name, "status": "hidden" if size else "empty", "record_count": 0}
        for name, size in HadoopFileSystem(spark, path).passed_over(path)
    ]
    checks = delivery.checks.union(create_dataframe(spark, FILE_CHECKS, *skipped))
    return replace(
        delivery, checks=checks, refused_files=delivery.refused_files + len(skipped)
    )


def read_delivery(
    spark: SparkSession,
    path: str,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    scan: Scan = scan_files,
) -> CsvDelivery:
    """Read a delivery for loading via :func:`check_delivery`, logging and skipping rejected files.

    Raises ``FileNotFoundError`` if the path is missing and ``ValueError`` if no file is accepted.
    """
    delivery = check_delivery(spark, path, missing_markers, scan)
    for rejection in delivery.refusals():
        log.warning("Refused %s", rejection)
    if not delivery.accepted_files:
        raise ValueError(
            f"No records to load in {path}: {delivery.refused_files} file(s) refused"
        )
    return delivery


def inspect_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its validation results, ``header`` and field positions.

    ``status`` is the first match among ``empty``, ``malformed`` (a record has more fields than
    the header), ``missing_columns`` and ``ok``. For files missing required columns, only the
    validation results are complete.
    """
    first_nonblank = (
        "min(IF(width IS NULL, NULL, struct(line_no, line_text, width, named)))"
    )
    file_stats = (
        _profile_lines(lines)
        .selectExpr("*", f"{first_nonblank} OVER (PARTITION BY file_name) AS opening")
        .groupBy("file_name", "opening")
        .agg(
            F.expr("greatest(sum(IF(width IS NULL, 0, lines)) - 1, 0) AS record_count"),
            F.expr("sum(IF(width > opening.width, lines, 0)) AS overlong_records"),
            F.expr("sum(IF(line_text = opening.line_text, lines, 0)) AS copies"),
            F.expr("bool_or(has_open_quote) AS has_open_quote"),
        )
        .select("*", "opening.*")
        .withColumn(
            "names",
            F.coalesce(F.transform(F.expr(_SPLIT_FIELDS_SQL), _unquote), F.array()),
        )
    )
    return file_stats.selectExpr(
        "file_name",
        "struct(line_no, line_text, width, copies) AS header",
        "record_count",
        "overlong_records",
        "has_open_quote",
        f"array_join(array_except({_REQUIRED_HEADERS_SQL}, coalesce(named, array())), ',') AS missing_columns",
        f"""CASE WHEN record_count = 0 THEN 'empty'
                 WHEN overlong_records > 0 THEN 'malformed'
                 WHEN missing_columns <> '' THEN 'missing_columns'
                 ELSE '{ACCEPTED}' END AS status""",
        f"transform({_REQUIRED_HEADERS_SQL}, name -> INT(array_position(names, name)) - 1) AS field_places",
        # Sort extra columns by name. An occurrence suffix disambiguates duplicate names.
        f"""sort_array(array_compact(transform(names, (name, place) ->
                IF(array_contains({_REQUIRED_HEADERS_SQL}, name), NULL, named_struct(
                    'name', name || '#' || size(filter(slice(names, 1, place), n -> n = name)),
                    'place', place))))) AS extras""",
        "coalesce(width - size(named), 0) AS extra_columns",
    )


def _profile_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines by field count (``width``) and required headers found (``named``).

    Each group keeps its first ``line_no``, and header candidates keep their ``line_text``. Only
    numbers and booleans are aggregated: ``min`` on a string or struct makes Spark sort every line.
    """
    if isinstance(lines.schema["line_no"].dataType, StructType):
        split_keys = ["line_no.part", "line_no.split"]
        first_line_sql = "struct(line_no.part, line_no.split, min(line_no.row) AS row)"
    else:
        split_keys, first_line_sql = [], "min(line_no)"
    found_headers = F.filter(
        F.transform(F.expr(_SPLIT_FIELDS_SQL), _unquote),
        lambda name: name.isin(*CSV_HEADERS),
    )
    return lines.groupBy(
        "file_name",
        *split_keys,
        F.expr(f"IF({_HAS_CONTENT}, size({_SPLIT_FIELDS_SQL}), NULL) AS width"),
        F.when(F.expr(_HAS_ANY_REQUIRED_HEADER), found_headers)
        .otherwise(F.array())
        .alias("named"),
        F.expr(
            f"IF({_HAS_ALL_REQUIRED_HEADERS} OR line_no IS NULL, line_text, NULL) AS line_text"
        ),
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr(f"{first_line_sql} AS line_no"),
        F.bool_or(ends_inside_quotes(F.col("line_text"))).alias("has_open_quote"),
    )


def _stage_layouts(layouts: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return stage_with_metrics(
        layouts.withColumn(
            "status", F.expr("IF(has_open_quote, 'unclosed_quote', status)")
        ),
        F.expr(f"count_if(status = '{ACCEPTED}') AS accepted_files"),
        F.expr(f"count_if(status <> '{ACCEPTED}') AS refused_files"),
        F.expr("count_if(has_open_quote) AS unclosed_files"),
        F.expr("count_if(header.copies > 1) AS repeated_headers"),
    )


def _select_record_lines(
    lines: DataFrame, layouts: DataFrame, counts: dict[str, int]
) -> DataFrame:
    """Return the data lines of the accepted files, each joined to its file's layout."""
    files = layouts.where(f"status = '{ACCEPTED}'")
    numbered = OrderedGroups(
        files, [], ["file_name"], counts["accepted_files"]
    ).numbered("file_no")
    layout_lookup = Lookup(numbered, fits_broadcast(files))
    layout_lookup = layout_lookup.select(
        "file_name", "file_no", "header", "field_places", "extras"
    )
    # Match headers by text, since line numbers can differ between passes. If a file repeats its
    # header, the later occurrences count as records and are added back.
    data_lines = lookup_join(lines.where(_HAS_CONTENT), layout_lookup, ["file_name"])
    data_lines = data_lines.where("line_text <> header.line_text")
    if not counts["repeated_headers"]:
        return data_lines
    repeated_headers = layout_lookup.rows.selectExpr(
        "*",
        "header.line_no",
        "explode(array_repeat(header.line_text, INT(header.copies - 1))) AS line_text",
    )
    return data_lines.unionByName(repeated_headers, allowMissingColumns=True)


def _extract_fields(lines: DataFrame, missing_markers: Sequence[str]) -> DataFrame:
    """Return each record's source location, plus its nine fields and ``extra_fields`` as strings.

    Missing values and fields past the end of a short record are null. ``extra_fields`` is a JSON
    object of the non-null extra columns.
    """
    unquoted, fields = _build_field_extractors(tuple(missing_markers))
    return lines.withColumn("fields", unquoted).select(
        "file_name", "file_no", "line_no", *fields
    )


@cache
def _build_field_extractors(markers: tuple[str, ...]) -> tuple[Column, list[Column]]:
    """Build expressions for the unquoted ``fields`` array and the columns extracted from it.

    Spark runs higher-order array functions without codegen, so they are only applied to lines
    with quotes or extra columns.
    """

    def get_field(index: Column) -> Column:
        return missing_to_null(F.get("fields", index), markers)

    line = F.col("line_text")
    unquoted = F.when(
        line.contains('"'), F.transform(F.expr(_SPLIT_FIELDS_SQL), _unquote)
    )
    extras = F.transform(
        "extras", lambda extra: F.struct(extra["name"], get_field(extra["place"]))
    )
    non_null = F.map_filter(
        F.map_from_entries(extras), lambda _, value: value.isNotNull()
    )
    return unquoted.otherwise(F.split(line, ",")), [
        *[
            get_field(F.col("field_places")[i]).alias(name)
            for i, name in enumerate(RAW_FIELDS)
        ],
        F.when(F.size("extras") > 0, F.to_json(non_null))
        .otherwise("{}")
        .alias("extra_fields"),
    ]


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
