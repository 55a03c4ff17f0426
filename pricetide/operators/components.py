"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from pricetide.operators.skew import find_hot_keys_from_counts, salt_count, salted_join
from pricetide.sources.scratch import measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with its ``component`` label.

    Each pass merges every node into the member of its neighbourhood with the smallest seeded hash.
    This removes a constant fraction of the nodes in expectation, so even a long chain takes a
    logarithmic number of passes, each over a smaller graph. Fully contracted components drop out.
    The first pass uses the smallest node id instead, so a star centred on it contracts in one pass.

    Joins on high-degree nodes (hubs), such as the first of a large group of duplicates, are salted.
    """
    # The array coerces both endpoints to one type, so a node has the same hash in either column.
    endpoints = array("a", "b")
    edges = measured(edges.select(endpoints[0].alias("a"), endpoints[1].alias("b")))
    passes: list[_Pass] = []
    while not passes or not edges.isEmpty():
        passes.append(_Pass.over(edges, seed=len(passes)))
        edges = measured(passes[-1].merged(edges))

    labels = passes.pop().targets
    for previous_pass in reversed(passes):
        labels = previous_pass.followed_by(labels)
    return labels


class _Pass(NamedTuple):
    """One contraction pass: the ``node`` to ``component`` mapping, and hub degrees by node hash.

    Only a node's neighbours can merge into it, so hubs are also the only skewed merge targets.
    """

    targets: DataFrame
    hubs: dict[int, int]

    @classmethod
    def over(cls, edges: DataFrame, seed: int) -> "_Pass":
        endpoints = [
            struct(
                xxhash64(side, lit(seed)) if seed else lit(0), col(side).alias("node")
            )
            for side in "ab"
        ]
        nodes = measured(
            edges.select(
                explode(array("a", "b")).alias("node"), least(*endpoints).alias("end")
            )
            .groupBy("node")
            .agg(F.min("end")["node"].alias("component"), count("*").alias("count"))
        )
        return cls(nodes.drop("count"), find_hot_keys_from_counts(nodes, ["node"]))

    def merged(self, edges: DataFrame) -> DataFrame:
        """Return the contracted graph's edges, without self-loops or duplicates."""
        for side, other in ("a", "b"), ("b", "a"):
            edges = self._joined(
                edges, self.targets.toDF(side, f"new_{side}"), side, other, "inner"
            )
        return (
            edges.where("new_a != new_b")
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )

    def followed_by(self, labels: DataFrame) -> DataFrame:
        """Propagate component labels from later passes back to this pass's nodes."""
        final_labels = labels.toDF("component", "final")
        return self._joined(
            self.targets, final_labels, "component", "node", "left"
        ).select("node", coalesce("final", "component").alias("component"))

    def _joined(
        self, df: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str
    ) -> DataFrame:
        if not self.hubs:
            return df.join(lookup, key, how)
        return salted_join(
            df, lookup, [key], row_id, salt_count(df, [key], hot=self.hubs), how
        )
