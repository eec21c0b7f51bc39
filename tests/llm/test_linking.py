from pyspark.sql.functions import broadcast, spark_partition_id

from tillstar.llm.linking import join_node_data, build_unresolved_tiles
from tillstar.runtime.scratch import materialize


def test_skewed_bucket_is_split_across_tasks(spark, as_if_large, with_settings):
    with_settings(
        {"spark.tillstar.broadcastBytes": "20000", "spark.tillstar.hotKeyRows": "1000"}
    )
    nodes = spark.range(0, 40_000, numPartitions=16).toDF("node")
    # Even nodes share one bucket and, except for node 2, one component. Odd nodes are bucketed in pairs.
    members = nodes.selectExpr(
        "if(node % 2 = 0, 0, xxhash64(node div 4)) as bucket", "node"
    )
    roots = nodes.where("node % 2 = 0 and node > 2").selectExpr("node", "0L as root")
    tiles = build_unresolved_tiles(members, broadcast(materialize(roots, "roots")))
    tiles = tiles.withColumn("task", spark_partition_id()).toPandas()
    assert tiles.node.nunique() == 40_000
    assert tiles.task.value_counts(normalize=True).max() < 0.15
    assert tiles.tile.value_counts().max() < 400


def test_join_shuffles_only_referenced_texts(spark, as_if_large, with_settings):
    with_settings(
        {
            "spark.tillstar.broadcastBytes": "20000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    texts = spark.range(5000).selectExpr("id as node", "sha2(string(id), 256) as text")
    nodes = spark.range(0, 40, numPartitions=1).selectExpr("id div 2 as node")
    result = join_node_data(nodes, materialize(texts, "texts"))
    assert sorted(result.collect()) == sorted(nodes.join(texts, "node").collect())

    def count_shuffle_records(plan) -> int:
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        upstream_records = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return upstream_records + (metric.get().value() if metric.isDefined() else 0)

    assert count_shuffle_records(result._jdf.queryExecution().executedPlan()) == 40 + 20
