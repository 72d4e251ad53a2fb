"""Schemas of the national and municipal feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

from tallyhouse.defaults import DATE_FORMAT
from tallyhouse.functions.dates import DateFormats


@dataclass(frozen=True)
class FeedSchema:
    """The expected header of a feed's files."""

    name: str
    columns: Mapping[str, str]
    """Mapping from each required header name to its output column name."""
    has_days: bool
    """Whether all extra header names are dates. If false, extra columns are ignored."""
    date_format: DateFormats = DATE_FORMAT
    """The format of the date headers."""


COUNT_COLUMNS = ("new_cases", "cumulative_cases", "new_deaths", "cumulative_deaths")
LABEL_COLUMNS = (
    "departamento",
    "codigo_departamento",
    "municipio",
    "codigo_municipio",
    "poblacion",
)

# The header of the worldwide national feed, exactly as published.
_NATIONAL_HEADER = (
    "Date_reported",
    "Country_code",
    "Country",
    "WHO_region",
    "New_cases",
    "Cumulative_cases",
    "New_deaths",
    "Cumulative_deaths",
)

NATIONAL = FeedSchema(
    "national", {name: name.lower() for name in _NATIONAL_HEADER}, has_days=False
)
MUNICIPAL = FeedSchema(
    "municipal", {name: name for name in LABEL_COLUMNS}, has_days=True
)
