"""Time-based holdout split for evaluating models on unseen future data."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.functions.dates import DATE


class Holdout(NamedTuple):
    earlier: DataFrame
    held_out: DataFrame
    first_day: date


def split_holdout(df: DataFrame, n_days: int) -> Holdout:
    """Hold out the ``n_days`` ending on the latest date. Rows with a null date are dropped."""
    (max_date,) = df.agg(F.max(DATE)).first()
    holdout_start = (max_date or date(2000, 1, 1)) - timedelta(days=n_days - 1)
    is_held_out = col(DATE) >= holdout_start
    return Holdout(df.filter(~is_held_out), df.filter(is_held_out), holdout_start)
