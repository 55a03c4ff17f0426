"""Connected components tests for skewed graphs with high-degree nodes."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from pricetide.operators.components import connected_components


def test_neighbours_of_high_degree_nodes_are_spread_across_partitions(
    spark, hot_keys, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Two star graphs share a leaf. One hub is in the int column, the other in the bigint column.
    edges = [(0, leaf) for leaf in range(10, 610)] + [
        (leaf, 1) for leaf in range(609, 900)
    ]
    edges_df = spark.createDataFrame([*edges, (2, 3)], "a int, b bigint")

    rows = (
        connected_components(edges_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert sorted(row.node for row in rows) == [0, 1, 2, 3, *range(10, 900)]
    assert sorted(Counter(row.component for row in rows).values()) == [2, 892]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
