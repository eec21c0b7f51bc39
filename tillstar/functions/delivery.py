"""Extract speed categories and durations from free-text delivery times such as ``2-3 hari``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    translate,
    when,
    zip_with,
)

from tillstar.functions import ColumnOrName, column

# Speed categories (fast, medium, slow, unknown) and the substrings that match them, in order of
# precedence.
FAST = "Cepat"
MEDIUM = "Sedang"
SLOW = "Lambat"
UNKNOWN = "Tidak Diketahui"
SPEED_RULES = (
    (FAST, ("1",)),
    (MEDIUM, ("2", "3")),
    (SLOW, ("4", "5", "minggu")),
)

# Duration in days of each time unit and non-numeric phrase, and the inclusive upper bounds of the
# fast and medium categories.
UNIT_DAYS = {"jam": 1 / 24, "hour": 1 / 24, "hari": 1, "day": 1, "minggu": 7, "week": 7}
PHRASE_DAYS = {"hari ini": 0, "same day": 0, "besok": 1, "next day": 1, "seminggu": 7}
FAST_DAYS = 1
MEDIUM_DAYS = 3


def speed_category(
    text: ColumnOrName = "delivery_time",
    rules: Sequence[tuple[str, Sequence[str]]] = SPEED_RULES,
) -> Column:
    """Return the category of the first matching rule, ignoring ASCII case.

    The default rules match substrings, not numeric values, so ``10 hari`` is fast and ``7 hari``
    is unknown. Published keys depend on this behavior; pass custom rules to classify differently.
    """
    text = column(text).cast("string")

    def contains_keyword(keyword: str) -> Column:
        # Digits have no case, so most rows need only a substring check rather than a regex.
        return (
            text.contains(keyword)
            if keyword.isdigit()
            else text.rlike(rf"(?i)\Q{keyword}\E")
        )

    matches = (
        when(reduce(or_, map(contains_keyword, keywords)), category)
        for category, keywords in rules
    )
    return coalesce(*matches, lit(UNKNOWN))


def stated_duration(text: ColumnOrName = "delivery_time") -> Column:
    """Extract the first ASCII digit sequence as a number, ignoring units; null if there is none."""
    return regexp_substr(text, lit("[0-9]+")).cast("double")


def promised_days(text: ColumnOrName = "delivery_time") -> Column:
    """The longest wait that the text names: ``2-3 hari`` is 3 and ``1 hari - 2 minggu`` is 14."""
    lower_text = lower(text)
    duration_pattern = (
        rf"(?<![0-9])([0-9]++(?:[.,][0-9]++)?+) *+({'|'.join(UNIT_DAYS)})"
    )
    numbers, units = (
        regexp_extract_all(lower_text, lit(duration_pattern), group) for group in (1, 2)
    )

    def to_days(number: Column, unit: Column) -> Column:
        days_per_unit = coalesce(
            *(when(unit == name, days) for name, days in UNIT_DAYS.items())
        )
        return translate(number, ",", ".").cast("double") * days_per_unit

    return greatest(
        array_max(zip_with(numbers, units, to_days)),
        *(
            when(lower_text.contains(phrase), days)
            for phrase, days in PHRASE_DAYS.items()
        ),
    )


def categorize_delivery_days(days: Column) -> Column:
    """Map a delivery duration in days to its speed category."""
    category = (
        when(days <= FAST_DAYS, FAST).when(days <= MEDIUM_DAYS, MEDIUM).otherwise(SLOW)
    )
    return when(days.isNull(), UNKNOWN).otherwise(category)
