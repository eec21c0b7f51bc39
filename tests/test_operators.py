"""Test each operator against a pure Python reference on random data with one hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.comparison import collect_row_counts
from tests.examples import create_df
from tillstar.operators.calendar import fill_missing_days
from tillstar.operators.components import find_component_roots
from tillstar.operators.cooccurrence import count_cooccurrences
from tillstar.operators.history import History, with_history
from tillstar.operators.hot_keys import build_hot_key_predicate
from tillstar.operators.lookup import anti_join, lookup
from tillstar.operators.ordering import with_dense_rank, with_running_totals
from tillstar.operators.quantiles import exact_quantiles
from tillstar.runtime.scratch import materialize

HOT_KEY = 7


@pytest.fixture
def rng():
    return random.Random(17)


def random_skewed_key(rng):
    return rng.choice([HOT_KEY, rng.randrange(60), rng.randrange(60)])


def test_hot_key_predicate_matches_only_skewed_keys(spark):
    uniform_df = spark.range(400_000).select((col("id") % 1_000).alias("key"))
    assert build_hot_key_predicate(uniform_df, ["key"]) is None
    skewed_df = uniform_df.union(spark.range(200_000).select(lit(None).cast("bigint")))
    assert skewed_df.filter(
        build_hot_key_predicate(skewed_df, ["key"])
    ).distinct().collect() == [(None,)]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_is_null_safe(spark, rng, either_plan, how):
    keys = [rng.choice([None, 99, random_skewed_key(rng)]) for _ in range(400)]
    names = {key: f"name {key}" for key in (None, *range(0, 60, 7))}
    lookup_table = materialize(
        create_df(spark, names.items(), "key int, name string"), "names"
    )
    expected = {
        "left": [(key, names.get(key)) for key in keys],
        "inner": [(key, names[key]) for key in keys if key in names],
        "semi": [(key,) for key in keys if key in names],
        "anti": [(key,) for key in keys if key not in names],
    }
    df = create_df(spark, zip(keys), "key int")
    assert collect_row_counts(lookup(df, lookup_table, ["key"], how)) == Counter(
        expected[how]
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(create_df(spark, [], "id int"), spark.range(1), ["id"])


def test_anti_join_returns_unmatched_keys(spark, either_plan):
    existing_keys = materialize(
        create_df(spark, zip([None, "a"]), "key string"), "known"
    )
    candidates_df = create_df(spark, zip([None, "", "a", "A"]), "key string")
    assert collect_row_counts(anti_join(candidates_df, existing_keys, ["key"])) == {
        ("",): 1,
        ("A",): 1,
    }


def test_running_totals(spark, rng, either_plan):
    groups = ["big"] * 8 + [None, "small"]
    rows = [(rng.choice(groups), step, rng.randrange(-5, 50)) for step in range(500)]
    totals, expected = Counter(), Counter()
    for group, step, term in reversed(rows):
        totals[group] += term
        expected[group, step, term, totals[group]] += 1
    materialized = materialize(
        create_df(spark, rows, "team string, step int, term int"), "rows"
    )
    totals_df = with_running_totals(
        materialized, [desc("step")], {"total": col("term")}, by=["team"]
    )
    assert collect_row_counts(totals_df) == expected


def test_dense_rank_with_sparse_and_negative_ids(spark, rng, either_plan):
    ids = sorted(
        {-(2**63), -1, 0, 63, 64, 2**63 - 1, *rng.sample(range(-900, 900), 500)}
    )
    ids_to_rank = [*ids[::9], -1, 63, 64, ids[-1]]
    ranked_df = with_dense_rank(
        create_df(spark, zip(ids_to_rank), "id bigint"),
        create_df(spark, zip(ids), "id bigint"),
        "id",
        "rank",
    )
    assert collect_row_counts(ranked_df) == Counter(
        (value, ids.index(value) + 1) for value in ids_to_rank
    )


def test_history(spark, rng, either_plan):
    days = [
        date(2024, 1, 1) + timedelta(offset) for offset in (0, 0, 0, 1, 2, 4, 5, 6, 30)
    ]
    notes = [None, "a", "b"]
    rows = [
        (
            random_skewed_key(rng),
            rng.choice(days),
            position,
            rng.randrange(9),
            rng.choice(notes),
        )
        for position in range(600)
    ]
    expected = Counter()
    for row in rows:
        key_rows = sorted(other for other in rows if other[0] == row[0])
        index = key_rows.index(row)
        running_total = sum(other[3] for other in key_rows[: index + 1])
        trailing_total = sum(
            other[3] for other in key_rows if 0 <= (row[1] - other[1]).days < 5
        )
        expected[
            row[2],
            running_total,
            key_rows[index - 1][4] if index else None,
            trailing_total,
        ] += 1

    schema = "key int, transaction_date date, row_ordinal bigint, term int, note string"
    history = History(
        running={"running": col("term")},
        previous={"last_note": col("note")},
        trailing={"recent": (col("term"), 5)},
    )
    result_df = with_history(
        create_df(spark, rows, schema), "key", history, slice_bits=6
    )
    assert (
        collect_row_counts(result_df, "row_ordinal", "running", "last_note", "recent")
        == expected
    )


def test_exact_quantiles_with_clustered_and_extreme_values(spark, rng, either_plan):
    def random_value():
        return rng.choice(
            [None, 5.0, 1000 + rng.random() * 1e-6, rng.uniform(-1, 1) * 1e200]
        )

    rows = [
        (rng.choice([None, 1, 1, 1, 2]), random_value(), rng.randrange(1, 4))
        for _ in range(300)
    ]
    values_by_group = defaultdict(list)
    for group, number, weight in rows:
        values_by_group[group] += [number] * weight if number is not None else []
    fractions = {"low": Fraction(1, 100), "middle": Fraction(2, 3), "top": Fraction(1)}
    expected = Counter(
        (
            group,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * f) - 1]
                for f in fractions.values()
            ),
        )
        for group, values in values_by_group.items()
    )
    df = create_df(spark, rows, "team int, number double, times int")
    quantiles_df = exact_quantiles(
        df, ["team"], col("number"), fractions, weight=col("times"), refining_buckets=64
    )
    assert collect_row_counts(quantiles_df) == expected


@pytest.mark.parametrize("at_least", [1, 5])
@pytest.mark.parametrize("items_per_tile", [1_000, 6])
def test_count_cooccurrences(spark, rng, items_per_tile, at_least):
    rows = [(random_skewed_key(rng), rng.randrange(-3, 22)) for _ in range(500)]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    pair_counts = Counter()
    for items in baskets.values():
        pair_counts.update(combinations_with_replacement(sorted(items), 2))
    purchases_df = create_df(spark, rows, "basket bigint, item bigint")
    counts_df = count_cooccurrences(
        purchases_df,
        "basket",
        "item",
        at_least,
        items_per_tile,
        rows_per_shard=(10, 50),
    )
    assert collect_row_counts(counts_df) == Counter(
        (*pair, n) for pair, n in pair_counts.items() if n >= at_least
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, rng, either_plan):
    nodes = rng.sample(range(1_000), 160)
    path = nodes[:100]
    star = nodes[100:155]
    cycle = nodes[155:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = {
        (node, min(component)): 1
        for component in (path, star, cycle)
        for node in sorted(component)[1:]
    }
    assert (
        collect_row_counts(
            find_component_roots(create_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_fill_missing_days(spark):
    rows = [
        (None, date(2024, 2, 28), 5),
        (None, date(2024, 3, 1), 7),
        ("x", date(2024, 3, 1), 1),
    ]
    df = create_df(spark, rows, "method string, transaction_date date, n int")
    assert collect_row_counts(fill_missing_days(df, "method", "n")) == Counter(
        [*rows, (None, date(2024, 2, 29), 0)]
    )
    assert (
        fill_missing_days(df, "method", "n", until=lit(date(2024, 3, 3))).count()
        == 5 + 3
    )
