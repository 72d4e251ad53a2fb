"""Cleaning rules that determine which rows are loaded from the feeds."""

from collections.abc import Sequence
from dataclasses import dataclass

from tallyhouse.defaults import (
    CAPITAL_CODE,
    COUNTRY,
    DATE_FORMAT,
    DEPARTMENT_CODES,
    YEAR,
)
from tallyhouse.functions.dates import DateFormats, parse_date_formats


@dataclass(frozen=True, kw_only=True)
class CleaningRules:
    """The country and year to load, and how to parse that country's feeds."""

    year: int = YEAR
    country: str = COUNTRY
    missing: str = "drop"
    """How to handle a missing national count: ``drop`` the row or ``fill`` in the value."""
    department_codes: Sequence[int] = DEPARTMENT_CODES
    """The minimum and maximum valid department codes."""
    capital_code: int = CAPITAL_CODE
    date_format: DateFormats = DATE_FORMAT
    """The date formats used in the global feed and the sheet headers."""

    def __post_init__(self):
        self._require_integers(1, "year")
        self._require_integers(0, "capital_code")
        if self.missing not in ("drop", "fill"):
            raise ValueError(f"missing must be 'drop' or 'fill', not {self.missing!r}")
        match self.department_codes:
            case [int(min_code), int(max_code)] if (
                min_code <= self.capital_code <= max_code
            ):
                pass
            case _:
                raise ValueError(
                    "department_codes must be two codes around the capital_code"
                )
        parse_date_formats(self.date_format)

    def _require_integers(self, min_value: int, *field_names: str) -> None:
        for name in field_names:
            value = getattr(self, name)
            if not isinstance(value, int) or value < min_value:
                raise ValueError(
                    f"{name} must be an integer of {min_value} or more, not {value!r}"
                )
