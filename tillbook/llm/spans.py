"""Column expressions that find and replace text spans using code point offsets."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so long arrays are accumulated in blocks of this many values.
_BLOCK_SIZE = 64


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if an array lambda references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, exclusive ``end`` and ``value``."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        end_offsets = F.when(
            F.size(values) > 0, _accumulate(offset_deltas, operator.add)
        ).otherwise(F.array())
        return F.zip_with(
            values,
            end_offsets,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of ``text`` from ``start`` to ``end`` with its ``replacement``.

    Spans may overlap. All covered characters are removed, and a span fully contained in another
    emits no replacement.
    """

    def rebuild_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def render_segment(span: Column, index: Column) -> Column:
            replacement = F.when(
                span["end"] > max_ends[index], span["replacement"]
            ).otherwise("")
            return F.concat(slice_text(max_ends[index], span["start"]), replacement)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(_accumulate(sorted_spans["end"], F.greatest), 0)
        # Slicing a string by code point scans from its start, so use an array for random access.
        return bind(
            F.split(text, ""),
            lambda characters: bind(
                max_ends, lambda ends: rebuild_text(characters, sorted_spans, ends)
            ),
        )

    keyed_spans = F.transform(
        spans, lambda span: F.struct(span["start"], -span["end"], span.alias("span"))
    )
    spans_by_start = F.sort_array(keyed_spans)["span"]
    return F.when(
        F.size(spans) > 0, bind(spans_by_start, apply_replacements)
    ).otherwise(text)


def _accumulate(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array with ``combine``, starting from 0."""

    def append_result(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan_in_blocks(values: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            carry = F.array(F.element_at(F.element_at(blocks, -1), -1))
            results = F.aggregate(
                F.slice(values, start + 1, _BLOCK_SIZE), carry, append_result
            )
            return F.array_append(blocks, F.slice(results, 2, _BLOCK_SIZE))

        block_starts = F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK_SIZE))
        blocks = F.aggregate(block_starts, F.array(F.array(F.lit(0))), append_block)
        return F.slice(F.flatten(blocks), 2, F.size(values))

    return bind(values, scan_in_blocks)
