"""Label connected components by their minimum node id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.components import connected_components
from pricetide.operators.skew import lookup_join
from pricetide.sources.scratch import measured


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for every node in the undirected edges ``(a, b)``."""
    labels = measured(connected_components(edges))
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(labels, min_nodes, ["component"], "node").select(
        "node", "component_id"
    )
