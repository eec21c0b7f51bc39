"""Skew-tolerant running totals, lags and trailing sums per key, in date order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    unix_date,
    when,
)

from tillstar.functions.dates import DATE
from tillstar.operators.hot_keys import build_hot_key_predicate
from tillstar.schema import POSITION

# Hot keys are split by day and by block of 2^16 positions, which bounds the size of each slice.
SLICE_BITS = 16


@dataclass(frozen=True)
class History:
    """Specification of the window columns to add, keyed by output column name.

    ``running``: an expression to sum up to and including the current row.
    ``previous``: an expression to lag by one row; null on the key's first row.
    ``trailing``: an expression to sum over a number of whole days ending on the row's date.
    Summed expressions must not be null.
    """

    running: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)
    trailing: Mapping[str, tuple[Column, int]] = field(default_factory=dict)

    @property
    def terms(self) -> dict[str, Column]:
        return {
            **self.running,
            **{name: expr for name, (expr, _) in self.trailing.items()},
        }

    def of_summaries(self) -> "History":
        """Return this spec for summary rows that hold each sum or last value by output name."""
        return History(
            {name: col(name) for name in self.running},
            {name: col(name) for name in self.previous},
            {name: (col(name), n_days) for name, (_, n_days) in self.trailing.items()},
        )


def with_history(
    df: DataFrame, key: str, history: History, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Add history columns to rows with a key and a date, ordered by date and then position.

    A regular key is one window partition. A hot key is split into slices that are windowed
    separately and then corrected using one summary row per slice. The summaries are in turn
    windowed per day and corrected using one row per day. Input rows are shuffled once either way.
    """
    is_hot = build_hot_key_predicate(df, [key])
    if is_hot is None:
        return _with_sliced_history(df, history, [key], POSITION)
    subkeys = {"_day": col(DATE), "_block": shiftright(POSITION, slice_bits)}
    sliced = df.withColumns(
        {name: when(is_hot, expr) for name, expr in subkeys.items()}
    )
    return _with_sliced_history(sliced, history, [key, *subkeys], POSITION).drop(
        *subkeys
    )


def _with_sliced_history(
    df: DataFrame, history: History, slice_keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Compute history columns per slice, then correct them recursively from slice summaries.

    ``slice_keys`` is the key and its progressively finer subkeys. ``tiebreaker`` orders the rows
    within a day.
    """
    columns = _history_columns(history, slice_keys, tiebreaker)
    *parent_keys, subkey = slice_keys
    if not parent_keys:
        return df.withColumns(columns)

    local_col = f"_own{subkey}"
    slices = df.filter(isnotnull(subkey)).groupBy(*slice_keys, DATE)
    summaries = slices.agg(
        *(F.sum(expr).alias(name) for name, expr in history.terms.items()),
        *(
            max_by(value, tiebreaker).alias(name)
            for name, value in history.previous.items()
        ),
    ).withColumn(local_col, struct(*columns))
    summaries = _with_sliced_history(
        summaries, history.of_summaries(), parent_keys, subkey
    )
    summaries = summaries.select(
        *slice_keys, local_col, struct(*columns).alias("_overall")
    )

    corrected = {
        name: F.expr(f"{name} + zeroifnull(_overall.{name} - {local_col}.{name})")
        for name in history.terms
    } | {
        name: F.expr(f"if(_opens_slice, _overall.{name}, {name})")
        for name in history.previous
    }
    is_first_in_slice = row_number().over(_ordered_window(slice_keys, tiebreaker)) == 1
    return (
        df.withColumns({**columns, "_opens_slice": is_first_in_slice})
        .join(summaries, list(slice_keys), "left")
        .withColumns(corrected)
        .select(*df.columns, *(name for name in columns if name not in df.columns))
    )


def _ordered_window(by: Sequence[str], tiebreaker: str) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(unix_date(DATE), tiebreaker)


def _history_columns(
    history: History, by: Sequence[str], tiebreaker: str
) -> dict[str, Column]:
    row_window = _ordered_window(by, tiebreaker)
    running_window = row_window.rowsBetween(Window.unboundedPreceding, 0)
    date_window = Window.partitionBy(*by).orderBy(unix_date(DATE))

    def cumulative_sum(expr: Column, days_ago: int) -> Column:
        window = date_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return coalesce(F.sum(expr).over(window), lit(0))

    return {
        **{
            name: F.sum(expr).over(running_window)
            for name, expr in history.running.items()
        },
        **{
            name: lag(value).over(row_window)
            for name, value in history.previous.items()
        },
        # Two expanding frames take one pass each; a sliding frame is recomputed whenever it moves.
        **{
            name: cumulative_sum(expr, 0) - cumulative_sum(expr, n_days)
            for name, (expr, n_days) in history.trailing.items()
        },
    }
