"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tillstar.catalog import QUERIES
from tillstar.operators.history import History, with_history
from tillstar.operators.lookup import lookup
from tillstar.operators.ordering import with_row_number
from tillstar.runtime.scratch import materialize


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(name):
        QUERIES[name](spark, data_dirs["small"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, as_if_large, with_settings):
    """Return 30,000 rows for a single date, half of which share one hot key."""
    with_settings(
        {"spark.sql.shuffle.partitions": "32", "spark.tillstar.hotKeyRows": "1000"}
    )
    return spark.range(0, 30_000, numPartitions=16).selectExpr(
        "id as row_ordinal",
        "if(id % 2 = 0, 0, id) as key",
        "date '2024-11-11' as transaction_date",
    )


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "city_stratified_sample",
        "delivery_category",
        "dimension_lookup",
        "fact_sales",
        "parse_dates",
        "purchase_list",
        "records_conform",
    ],
)
def test_plan_has_no_shuffle_or_python_udf(plan_of, name):
    assert not re.search(r"\bExchange|Python|InArrow|InPandas", plan_of(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    {
        "monthly_sales_trend": "transaction_date:date,total_amount:double",
        "coupon_usage": "coupon_code:string",
        "dim_date": "transaction_date:date",
    }.items(),
)
def test_plan_has_single_scan_with_column_pruning(plan_of, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_of(name)) == [columns]


def test_date_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [IsNotNull(transaction_date)]" in plan_of("keyed_dimensions")


def test_history_distributes_hot_key_across_partitions(skewed):
    history = History(running={"purchase_no": lit(1)})
    assert largest_task_share(with_history(skewed, "key", history, slice_bits=8)) < 0.15


def test_row_number_distributes_large_group_across_partitions(skewed):
    numbered_df = with_row_number(
        skewed, ["row_ordinal"], "position", by=["transaction_date"]
    )
    assert largest_task_share(numbered_df) < 0.15


def test_lookup_distributes_hot_key_when_table_exceeds_broadcast_threshold(
    skewed, with_settings
):
    with_settings({"spark.tillstar.broadcastBytes": "10000"})
    lookup_table = materialize(skewed.groupBy("key").count(), "keys")
    assert largest_task_share(lookup(skewed, lookup_table, ["key"])) < 0.15
