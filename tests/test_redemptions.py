"""Test coupon redemptions and period matching against a brute-force reference on synthetic data."""

import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.comparison import collect_row_counts
from tests.examples import create_df, make_transaction, transactions
from tillstar.analytics import redemptions
from tillstar.analytics.redemptions import STATUSES, audit_redemptions
from tillstar.operators.periods import _prune_hot_key_periods, min_over_covering_periods
from tillstar.runtime.scratch import materialize
from tillstar.sources.tables import OFFERS_SCHEMA


def day(offset: int) -> date:
    return date(1969, 11, 1) + timedelta(offset)


def reference_audit(customer_id, coupon_code, redemption_date, offers):
    if customer_id is None:
        return "anonymous", None, None
    candidates = []
    for offer_id, *key, start_date, end_date, _, arm in offers:
        if (
            key == [customer_id, coupon_code]
            and start_date
            and end_date
            and start_date <= end_date
        ):
            if start_date <= redemption_date <= end_date and arm in (
                "sent",
                "held_out",
            ):
                candidates.append((0 if arm == "sent" else 1, 0, offer_id))
            elif arm == "sent" and end_date < redemption_date:
                candidates.append((2, (redemption_date - end_date).days, offer_id))
            elif arm == "sent":
                candidates.append((3, (start_date - redemption_date).days, offer_id))
    if not candidates:
        return "not_offered", None, None
    precedence, gap_days, offer_id = min(candidates)
    return STATUSES[precedence], offer_id, gap_days


@pytest.mark.parametrize(("n_uses", "n_offers"), [(1_500, 900), (20, 0), (0, 20)])
def test_audit_handles_nulls_duplicates_and_hot_key(
    spark, either_plan, n_uses, n_offers
):
    rng = random.Random(3)

    def random_key():
        customer_id = rng.choices([7, None, rng.randrange(40)], [3, 1, 6])[0]
        return (
            customer_id,
            rng.choices(["A", "a", "", "NO_COUPON", None], [8, 3, 1, 1, 1])[0],
        )

    def make_offer(offer_id):
        start = rng.randrange(0, 120, 3)
        length = rng.choice([-1, 0, 0, 1, 2, 6, 9, 30])
        bounds = (
            None if rng.random() < 0.03 else day(n) for n in (start, start + length)
        )
        return (
            offer_id,
            *random_key(),
            *bounds,
            None,
            rng.choice(["sent", "sent", "held_out", "Sent", None]),
        )

    offers = [
        make_offer(offer_id) for offer_id in rng.sample(range(-500, 500), n_offers)
    ]
    coupon_uses = [(*random_key(), day(rng.randrange(-20, 170))) for _ in range(n_uses)]
    offers, coupon_uses = offers + offers[:50], coupon_uses + coupon_uses[:50]
    sales = (
        make_transaction(customer_id=c, coupon_code=code, transaction_date=d)
        for c, code, d in coupon_uses
    )
    audit_df = audit_redemptions(
        transactions(spark, sales), create_df(spark, offers, OFFERS_SCHEMA)
    )
    assert collect_row_counts(audit_df) == Counter(
        (position, *coupon_use, *reference_audit(*coupon_use, offers))
        for position, coupon_use in enumerate(coupon_uses, start=1)
        if coupon_use[1] in ("A", "a")
    )


def test_min_over_covering_periods_drops_uncovered_days_and_null_keys(
    spark, either_plan
):
    periods = [
        (1, day(0), day(9), 5),
        (1, day(9), date.max, 3),
        (None, day(0), day(9), 1),
    ]
    days = [
        (1, day(-1)),
        (1, day(0)),
        (1, day(9)),
        (1, day(9)),
        (1, None),
        (None, day(1)),
    ]
    result_df = min_over_covering_periods(
        create_df(spark, days, "key int, day date"),
        create_df(spark, periods, "key int, first_day date, last_day date, value int"),
        ["key"],
    )
    assert collect_row_counts(result_df) == {(1, day(0), 5): 1, (1, day(9), 3): 1}


def test_offers_are_shuffled_once_before_explode(spark, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(redemptions, "materialize", explain_and_materialize)
    offers_df = create_df(
        spark, [(1, 1, "A", day(0), day(9), None, "sent")], OFFERS_SCHEMA
    )
    audit_redemptions(
        transactions(spark, [make_transaction(coupon_code="A")] * 2), offers_df
    )
    plan_nodes = re.findall(r"\b(Exchange|Generate) ", capsys.readouterr().out)
    # One exchange shuffles the offers; the other deduplicates the redemption dates.
    assert plan_nodes[plan_nodes.index("Exchange") :] == ["Exchange", "Exchange"]


def test_pruned_hot_key_period_count_is_bounded_by_date_range(spark, as_if_large):
    start_date = date_add(lit(day(0)), (col("id") % 50).cast("int"))
    end_date = date_add(start_date, (col("id") % 31).cast("int"))
    periods_df = spark.range(100_000).select(lit(7), start_date, end_date, "id")
    assert (
        _prune_hot_key_periods(
            periods_df.toDF("key", "first_day", "last_day", "value"), ["key"]
        ).count()
        < 1_000
    )
