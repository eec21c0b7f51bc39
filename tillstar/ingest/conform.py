"""Parse raw string columns into typed transactions and tag invalid rows with a reject reason."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from tillstar.functions.cells import null_if_missing, parse_id, parse_number
from tillstar.functions.coupons import COUPON, record_coupon
from tillstar.functions.dates import DATE, lenient_date, loose_date, plain_date
from tillstar.schema import ID_COLUMNS, PARSED_COLUMNS, TRANSACTION_COLUMNS

REJECT_REASON = "reject_reason"
BROKEN_RECORD_REASON = "record:broken"


@dataclass(frozen=True)
class LoadRule:
    """The date parser and required columns for a load. All other columns are nullable."""

    parse_date: Callable[[str], Column]
    required: tuple[str, ...]

    def parse(self, target_col: str, source_col: str) -> Column:
        """Parse the strings in ``source_col`` as the type of transaction column ``target_col``."""
        if target_col == DATE:
            return self.parse_date(source_col)
        return (
            parse_id(source_col)
            if target_col in ID_COLUMNS
            else parse_number(source_col)
        )


MART_RULE = LoadRule(loose_date, required=(DATE,))
RECORD_RULE = LoadRule(plain_date, required=PARSED_COLUMNS)


def build_mart_rule(date_layouts: Sequence[str]) -> LoadRule:
    """Return ``MART_RULE`` extended with fallback date formats."""
    return replace(MART_RULE, parse_date=partial(lenient_date, layouts=date_layouts))


def conform(raw_df: DataFrame, rule: LoadRule) -> DataFrame:
    """Parse the ID, numeric and date columns without dropping any rows.

    Missing values must already be null. ``reject_reason`` holds each row's first validation
    error, such as ``total_amount:malformed``, checking required columns first. It is null for
    valid rows.
    """
    parsed_cols = {name: f"_parsed_{name}" for name in PARSED_COLUMNS}
    typed_df = raw_df.withColumns(
        {alias: rule.parse(name, name) for name, alias in parsed_cols.items()}
    )

    reasons = (
        [when(col("is_broken"), BROKEN_RECORD_REASON)]
        if "is_broken" in raw_df.columns
        else []
    )
    for name in sorted(PARSED_COLUMNS, key=lambda name: name not in rule.required):
        missing = f"{name}:missing" if name in rule.required else None
        malformed = f"{name}:malformed"
        reasons.append(
            when(isnull(name), missing).when(isnull(parsed_cols[name]), malformed)
        )

    return typed_df.select(
        *(
            col(parsed_cols[name]).alias(name) if name in parsed_cols else name
            for name in raw_df.columns
        ),
        coalesce(*reasons).alias(REJECT_REASON),
    )


def conform_records(raw_df: DataFrame) -> DataFrame:
    """Conform rows to the record schema, requiring all IDs and numbers and a strict date format."""
    return conform(raw_df, RECORD_RULE).withColumn(COUPON, record_coupon())


def nullify_missing_tokens(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value markers such as '' and ``N/A`` with null, as the export reader does."""
    return raw_df.withColumns(
        {name: null_if_missing(name) for name in TRANSACTION_COLUMNS}
    )
