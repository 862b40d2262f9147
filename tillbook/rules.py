"""Configuration for parsing and validating raw sales and assigning age bands."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

# Null markers written by spreadsheets and export tools.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ISO_DATE_FORMATS = ("yyyy-M-d H:mm:ss", "yyyy-M-d")


@dataclass(frozen=True)
class Limits:
    """Inclusive lower and upper bounds for a numeric field."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise ValueError(
                f"Limits must run from low to high, not {self.low} to {self.high}"
            )


@dataclass(frozen=True)
class AgeBand:
    """An age range from ``low`` to ``high``. The upper bound is inclusive if ``includes_high``."""

    label: str
    low: float = -math.inf
    high: float = math.inf
    includes_high: bool = True


# Default age bands. Each age is assigned to the first matching band, so the final unbounded band
# also catches fractional ages that fall between bands, such as 25.5.
AGE_BANDS = (
    AgeBand("<18", high=18, includes_high=False),
    AgeBand("18-25", 18, 25),
    AgeBand("26-35", 26, 35),
    AgeBand("36-45", 36, 45),
    AgeBand("46-60", 46, 60),
    AgeBand("60+"),
)


@dataclass(frozen=True)
class CleaningRules:
    """Configurable rules for cleaning the feed.

    ``date_formats`` are tried in order, with the two ISO formats first. Patterns support ``yyyy``,
    ``M``, ``MM``, ``d``, ``dd``, ``H``, ``HH``, ``mm``, ``ss``, punctuation and quoted literals.
    """

    age: Limits = Limits(0, 120)
    quantity: Limits = Limits(0, 1_000)
    price_per_unit: Limits = Limits(0, 100_000)
    age_bands: tuple[AgeBand, ...] = AGE_BANDS
    date_formats: tuple[str, ...] = ISO_DATE_FORMATS
    missing_markers: tuple[str, ...] = MISSING_MARKERS

    def __post_init__(self) -> None:
        for name in ("age_bands", "date_formats", "missing_markers"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if not self.date_formats:
            raise ValueError("At least one date format is required")

    @property
    def limits(self) -> dict[str, Limits]:
        """Limits keyed by field name, in feed column order."""
        return {
            "age": self.age,
            "quantity": self.quantity,
            "price_per_unit": self.price_per_unit,
        }

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "CleaningRules":
        """Build rules from a JSON-style mapping, such as ``{"age": [16, 100], ...}``."""
        kwargs = dict(settings)
        if unknown_keys := kwargs.keys() - {field.name for field in fields(cls)}:
            raise ValueError(
                f"Unknown cleaning rules: {', '.join(sorted(unknown_keys))}"
            )
        for name in cls().limits.keys() & kwargs.keys():
            kwargs[name] = Limits(*kwargs[name])
        if "age_bands" in kwargs:
            kwargs["age_bands"] = [AgeBand(**band) for band in kwargs["age_bands"]]
        return cls(**kwargs)


DEFAULT_RULES = CleaningRules()
