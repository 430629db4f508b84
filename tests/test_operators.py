"""Validate the distributed operators against brute-force reference implementations."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lag, lead

from bookyield.operators.graphs import connected_components, trace_to_roots
from bookyield.operators.percentiles import exact_percentiles
from bookyield.operators.reuse import checkpoint_iteration
from bookyield.operators.timeline import along_timeline
from bookyield.session import temporary_settings
from tests.comparison import assert_same_rows, rows_of


@pytest.mark.parametrize("period_length", [1, 7, 100_000])
def test_timeline_matches_window_functions_for_any_period_length(spark, period_length):
    rng = Random(period_length)
    input_df = spark.createDataFrame(
        pa.table(
            {
                "key": [
                    rng.choice(["hot", "hot", None, f"cold{rng.randrange(40)}"])
                    for _ in range(400)
                ],
                "time": rng.sample(range(-500, 500), 400),
                "value": [rng.choice([None, "a", "b"]) for _ in range(400)],
                "amount": [rng.randrange(-5, 9) for _ in range(400)],
            }
        )
    )
    result_df = along_timeline(
        input_df,
        ["key"],
        ["time"],
        floor(col("time") / period_length),
        previous={"before": col("value")},
        following={"after": col("value")},
        running={"so_far": col("amount")},
    )
    window = Window.partitionBy("key").orderBy("time")
    expected_columns = {
        "before": lag("value"),
        "after": lead("value"),
        "so_far": F.sum("amount"),
    }
    assert_same_rows(
        result_df,
        input_df.withColumns(
            {name: expr.over(window) for name, expr in expected_columns.items()}
        ),
    )


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "one": [4.0],
        "two": [-1.0, 1e6],
        "ties": [0.0] * 300 + [5.0] * 300,
        "one bin": list(100 + rng.random(500) / 1000),
        "long tail": list(rng.standard_cauchy(2001)),
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "greatest": 1.0}
    assert_same_rows(
        exact_percentiles(
            spark.createDataFrame(pa.Table.from_pylist(rows)),
            ["key"],
            "value",
            quantiles,
        ),
        [
            (key, *np.quantile(values, list(quantiles.values())).tolist())
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_match_reference_on_chain_star_and_random_graphs(
    spark, edges_per_batch
):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, 1001 + leaf) for leaf in range(200)
    ]
    edges += [
        (2000 + rng.randrange(300), 2000 + rng.randrange(300)) for _ in range(160)
    ] + edges[:20]
    component_by_node = {}
    for left, right in edges:
        if left != right:
            merged = component_by_node.get(
                left, frozenset([left])
            ) | component_by_node.get(right, frozenset([right]))
            component_by_node.update(dict.fromkeys(merged, merged))

    edge_rows = [
        {"node": left, "neighbour": right}
        for left, right in [*edges, (5000, 5000), (5001, None)]
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    ):
        components_df = connected_components(
            spark.createDataFrame(pa.Table.from_pylist(edge_rows))
        )
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(component_by_node.values()))
    )
    assert all(label in nodes for label, nodes in actual)


def test_roots_match_reference_traversal_on_chains_trees_and_cycles(spark):
    rng = Random(4)
    parents = {node: node - 1 for node in range(70)}
    parents |= {100: 100, 101: 102, 102: 101, 103: 104, 104: 105, 105: 103}
    parents |= {node: node - 1 for node in range(106, 120)}
    parents |= {
        node: rng.choice([None, rng.randrange(200, 420)] + [200] * 2)
        for node in range(200, 400)
    }

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    nodes_df = spark.createDataFrame(
        pa.table({"node": list(parents), "parent": list(parents.values())})
    )
    roots_df = trace_to_roots(nodes_df).select(
        "node", col("root.node").alias("root"), "steps"
    )
    assert rows_of(roots_df) == rows_of([(node, *find_root(node)) for node in parents])


def test_size_estimate_and_partition_count_do_not_grow_across_iterations(spark, capsys):
    df = spark.range(100)
    for _ in range(4):
        df, even_count = checkpoint_iteration(
            df.union(df).join(df, "id").distinct(), col("id") % 2 == 0
        )
    df.explain("cost")
    assert "sizeInBytes=800.0 B" in capsys.readouterr().out
    assert (even_count, df.rdd.getNumPartitions()) == (50, 1)
