"""Parse dates and derive date keys and labels. All results are time zone independent."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    floor,
    format_string,
    regexp_replace,
    when,
    year,
)

from tillstar.functions import ColumnOrName, column

DATE = "transaction_date"

_YEAR_MONTH_DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# Common fallback formats for shops that use day-first or month-first dates.
DAY_FIRST = ("d/M/yyyy", "yyyyMMdd")
MONTH_FIRST = ("M/d/yyyy", "yyyyMMdd")

_LAYOUT_FIELDS = {
    "yyyy": "(?<y>[0-9]{4})",
    "MM": "(?<m>[0-9]{2})",
    "M": "(?<m>[0-9]{1,2})",
    "dd": "(?<d>[0-9]{2})",
    "d": "(?<d>[0-9]{1,2})",
}


def plain_date(text: ColumnOrName = DATE) -> Column:
    """Parse a year-month-day date with no surrounding characters; null if invalid."""
    text = column(text)
    return when(text.rlike(rf"\A{_YEAR_MONTH_DAY_PATTERN}\z"), text.try_cast("date"))


def loose_date(text: ColumnOrName = DATE) -> Column:
    """Parse a year-month-day date, ignoring surrounding spaces and any time or zone suffix."""
    text = column(text)
    return when(
        text.rlike(rf"\A *{_YEAR_MONTH_DAY_PATTERN}(?:[ T]|\z)"), text.try_cast("date")
    )


def lenient_date(
    text: ColumnOrName = DATE, layouts: Sequence[str] = DAY_FIRST
) -> Column:
    """Parse with ``loose_date``, falling back to the first of ``layouts`` that yields a valid date.

    Each format, such as ``dd.MM.yyyy``, must contain ``yyyy``, ``M`` or ``MM``, and ``d`` or
    ``dd``. A single letter matches one or two digits. Surrounding spaces are allowed, and no other
    formats are tried.
    """
    normalized = (
        regexp_replace(text, _layout_to_regex(layout), "${y}-${m}-${d}")
        for layout in layouts
    )
    return coalesce(loose_date(text), *map(plain_date, normalized))


def date_id(day: ColumnOrName = DATE) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def month_number(day: ColumnOrName = DATE) -> Column:
    """Return the months elapsed since the start of year 0. Divide by 12 for the fractional year."""
    return year(day) * 12 + F.month(day) - 1


def month_label(month: ColumnOrName) -> Column:
    """Format a ``month_number`` as yyyy-MM."""
    month = column(month)
    return format_string("%04d-%02d", floor(month / 12), month % 12 + 1)


def shopping_day(day: ColumnOrName = DATE) -> Column:
    """Return the day of month (to capture paydays), or 0 for a double-date sale such as 11.11."""
    return when(F.day(day) == F.month(day), 0).otherwise(F.day(day))


def _layout_to_regex(layout: str) -> str:
    tokens = re.findall("y+|M+|d+|.", layout)
    fields = sorted(filter(str.isalpha, tokens))
    if [field[0] for field in fields] != list("Mdy") or set(
        fields
    ) - _LAYOUT_FIELDS.keys():
        raise ValueError(
            f"a date layout needs yyyy, M or MM, and d or dd, unlike {layout!r}"
        )
    regex_parts = (_LAYOUT_FIELDS.get(token, re.escape(token)) for token in tokens)
    return rf"\A *{''.join(regex_parts)} *\z"
