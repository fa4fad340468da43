"""Parsing of manually entered dates, and helpers for timezone-naive timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    hour,
    lit,
    lower,
    make_timestamp_ntz,
    month,
    nullif,
    regexp_replace,
    year,
)

from onefold.functions.text import WHITE_SPACE, strip
from onefold.model import TIME

# Lowercase placeholder values that denote a missing date.
NULL_DATE_TOKENS = ("", "sin fecha", "n/a", "null")

_YEAR = "((?!0000)[0-9]{4})"
_DAY_OR_MONTH = "([0-9]{1,2})"
# Supported formats: year-month-day, day/month/year and year/month/day.
_DATE_FORMATS = (
    f"{_YEAR}-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}",
    f"{_DAY_OR_MONTH}/{_DAY_OR_MONTH}/{_YEAR}",
    f"{_YEAR}/{_DAY_OR_MONTH}/{_DAY_OR_MONTH}",
)
_RAW_DATE_PATTERN = (
    rf"(?s)\A{WHITE_SPACE}*+(?:{'|'.join(_DATE_FORMATS)}){WHITE_SPACE}*+\z|\A.*"
)
# Capture groups of non-matching formats are empty, so unsupported input becomes "--".
_ISO_DATE_REPLACEMENT = "$1$6$7-$2$5$8-$3$4$9"


def parse_date(text: Column) -> Column:
    """Parse a date in one of the supported formats; return null for any other input."""
    iso_date = regexp_replace(text, _RAW_DATE_PATTERN, _ISO_DATE_REPLACEMENT)
    return nullif(iso_date, lit("--")).try_cast("date")


def says_no_date(text: Column) -> Column:
    """Return true if the date is null or a missing-date placeholder, as opposed to malformed."""
    return text.isNull() | lower(strip(text)).isin(*NULL_DATE_TOKENS)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which depends on the session time zone and its DST changes."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(timestamp), month(timestamp), day(timestamp), hour(timestamp), zero, zero
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast(TIME)
