from tillstar.operators import components


def test_small_graph_with_many_partitions_skips_relink_iterations(
    spark, with_settings, monkeypatch
):
    with_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    relink_calls = []
    original_relink = components._relink_larger
    monkeypatch.setattr(
        components,
        "_relink_larger",
        lambda edges: relink_calls.append(1) or original_relink(edges),
    )
    chain_edges = spark.range(0, 300, numPartitions=12).selectExpr("id", "id + 1")
    roots = components.find_component_roots(chain_edges.union(chain_edges))
    assert sorted(roots.collect()) == [(node, 0) for node in range(1, 301)]
    assert not relink_calls
