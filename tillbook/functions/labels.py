"""Label normalisation, and labels derived from ages, months and counters."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.rules import AGE_BANDS, AgeBand

UNKNOWN_AGE = "Unknown"

# Unicode whitespace. Python also counts the four ASCII separator controls, which Unicode does not.
_WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)
# Capitalised words separated by spaces or punctuation. Most input labels already match.
_NORMALISED_LABEL_PATTERN = r"\A[A-Z]\p{Ll}*+(?:[ -@]++[A-Z]\p{Ll}*+)*+\z"
_NOT_A_CASED_LETTER = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def tidy_label(text: Column) -> Column:
    """Trim Unicode whitespace and title-case each run of cased letters, e.g. ``Men'S Wear``.

    ``initcap`` only treats spaces as word boundaries, so a space is inserted after each character
    that is not a cased letter, then removed again by halving each run of spaces.
    """
    padded = F.regexp_replace(
        F.btrim(text, F.lit(_WHITESPACE)), _NOT_A_CASED_LETTER, "$0 "
    )
    title_cased = F.regexp_replace(F.initcap(padded), " ( ?)", "$1")
    return F.when(text.rlike(_NORMALISED_LABEL_PATTERN), text).otherwise(title_cased)


def age_group(age: Column, bands: Sequence[AgeBand] = AGE_BANDS) -> Column:
    """Return the first matching band's label, or ``Unknown`` for a null or unmatched ``age``."""
    label = F.when(age.isNull(), UNKNOWN_AGE)
    for band in bands:
        within_upper_bound = age <= band.high if band.includes_high else age < band.high
        label = label.when((age >= band.low) & within_upper_bound, band.label)
    return label.otherwise(UNKNOWN_AGE)


def age_band_number(label: Column, bands: Sequence[AgeBand] = AGE_BANDS) -> Column:
    """Return the 1-based display order of an age band. Unrecognised labels sort last."""
    position = F.array_position(F.lit([band.label for band in bands]), label)
    return F.when(position > 0, position).otherwise(len(bands) + 1).cast("int")


def month_name(month: Column) -> Column:
    """Return ``Jan`` to ``Dec`` for months 1 to 12 regardless of locale, otherwise null."""
    return F.when(
        month.between(1, 12), F.monthname(F.make_date(F.lit(2000), month, F.lit(1)))
    )


def run_status(rows_dropped: Column) -> Column:
    """Return ``Clean`` if the run dropped no rows, otherwise ``Issues``."""
    return F.when(rows_dropped == 0, "Clean").otherwise("Issues")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
