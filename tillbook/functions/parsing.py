"""Parse IDs, timestamps and numbers from strings. Invalid input yields null, never an error.

Spark's casts are too lenient (``25d`` as a number, ``2024`` as a timestamp), so each value is
validated against a regex before it is cast.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.rules import ISO_DATE_FORMATS, MISSING_MARKERS

_INTEGER_PATTERN = r"[+-]?\d++(?:\.0*+)?"
_NUMBER_PATTERN = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))"

# Regex for each date format symbol. The symbol's first letter identifies the datetime field.
_DATE_SYMBOLS = {
    "yyyy": r"(?!0000)\d{4}",
    "M": r"\d\d?",
    "MM": r"\d\d",
    "d": r"\d\d?",
    "dd": r"\d\d",
    "H": r"\d\d?",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"\d\d",
}
_FORMAT_TOKEN_PATTERN = re.compile(
    r"'(?P<quoted>[^']*)'|(?P<symbol>([A-Za-z])\3*)|(?P<plain>.)", re.DOTALL
)


def missing_to_null(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace values that exactly match one of ``markers`` with null."""
    return F.when(~text.isin(*markers), text)


def parse_id(text: Column) -> Column:
    """Parse an ID such as ``007`` or ``7.0`` as a 64-bit integer."""
    return F.when(
        text.rlike(_anchor_pattern(_INTEGER_PATTERN)),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent, or an infinity, as a double."""
    return F.when(text.rlike(_anchor_pattern(_NUMBER_PATTERN)), text.try_cast("double"))


def parse_timestamp(text: Column, formats: Sequence[str] = ISO_DATE_FORMATS) -> Column:
    """Parse a valid date or timestamp in one of ``formats`` as ``TIMESTAMP_NTZ``.

    Non-ISO formats are rewritten in ISO order and cast. ``to_timestamp`` would parse them in the
    session time zone and shift times that fall in a daylight saving gap.
    """
    candidates = []
    if iso_patterns := [
        _date_format_to_regex(f)[0] for f in formats if f in ISO_DATE_FORMATS
    ]:
        candidates.append(
            F.when(text.rlike(_anchor_pattern("|".join(iso_patterns))), text)
        )
    for pattern, replacement in (
        _date_format_to_regex(f) for f in formats if f not in ISO_DATE_FORMATS
    ):
        anchored = _anchor_pattern(pattern)
        candidates.append(
            F.when(text.rlike(anchored), F.regexp_replace(text, anchored, replacement))
        )
    return F.coalesce(
        *[candidate.try_cast("timestamp_ntz") for candidate in candidates]
    )


def _anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing surrounding ASCII whitespace."""
    return rf"\A\s*+(?:{pattern})\s*+\z"


def _date_format_to_regex(date_format: str) -> tuple[str, str]:
    """Return a regex for ``date_format`` and a replacement that puts its fields in ISO order."""
    pattern, groups = "", {}
    for token in _FORMAT_TOKEN_PATTERN.finditer(date_format):
        symbol = token["symbol"]
        if symbol is None:
            pattern += re.escape(token["plain"] or token["quoted"])
        elif symbol in _DATE_SYMBOLS and symbol[0] not in groups:
            pattern += f"({_DATE_SYMBOLS[symbol]})"
            groups[symbol[0]] = f"${len(groups) + 1}"
        else:
            raise ValueError(
                f"Unknown or repeated symbol {symbol!r} in {date_format!r}"
            )
    if not groups.keys() >= {"y", "M", "d"}:
        raise ValueError(f"Date format {date_format!r} needs a year, a month and a day")
    return pattern, "{y}-{M}-{d} {H}:{m}:{s}".format_map(
        dict.fromkeys("Hms", "0") | groups
    )
