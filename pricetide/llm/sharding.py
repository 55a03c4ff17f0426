"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets a cost ``-ln(u) / weight``, where ``u`` is a hash of its name and
the row key. The row goes to the lowest-cost child, as in CRUSH (Weil et al., 2006). Each child is
therefore selected in proportion to its weight, and its cost is independent of its siblings. When
weights change, rows only move into or out of a subtree whose weight changed.

A shard may be vacant (inactive). A row then goes to the active shard whose path has the lowest
loss, the total excess cost over the best child at each level. These losses are independent
exponential variables across shards (Maddison et al., 2014), so the distribution stays proportional
to weight, and activating a vacant shard only moves rows into that shard.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    flatten,
    floor,
    from_json,
    lit,
    ln,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pricetide.llm.batches import wrap_input_row
from pricetide.llm.numbering import with_shuffled_row_number

_CHILD_SCHEMA = (
    "struct<name: string, weight: double, number: int, shards: int, vacant: int>"
)


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False


class ShardTree:
    """Shards grouped into racks and regions. A subtree's weight is the sum of its shard weights."""

    def __init__(self, shards: Iterable[Shard]):
        self.shards = list(shards)
        if all(shard.vacant for shard in self.shards):
            raise ValueError("a tree needs a shard in service")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("two shards have the same number")
        if not all(0 < shard.weight < math.inf for shard in self.shards):
            raise ValueError("weights must be positive")

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equal-weight shards rack by rack, padding the last region with vacancies.

        Adding a shard fills a vacancy or starts a new region, so rows only move into the new shard.
        """
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            Shard(
                f"region-{n // shards_per_region}",
                f"rack-{n // shards_per_rack}",
                n,
                vacant=n >= n_shards,
            )
            for n in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
        )

    def locate(self, key: Column) -> Column:
        """Return the shard number for a key. Null is treated like any other key."""
        paths = array(struct(lit(0.0).alias("loss"), lit(0).alias("number")))
        for level in self._levels():
            children = from_json(
                lit(json.dumps(level)), f"array<array<{_CHILD_SCHEMA}>>"
            )
            paths = _evaluate_once(_extend_paths(paths, children, key), _prune_paths)
        return array_min(paths)["number"]

    def _levels(self) -> Iterable[list[list[dict]]]:
        """Yield each level's nodes grouped by parent. Internal nodes are numbered by position."""
        parents = [()]
        for depth in (1, 2, 3):
            shards_by_path, children = defaultdict(list), defaultdict(list)
            for shard in self.shards:
                shards_by_path[shard[:depth]].append(shard)
            for node_idx, (path, shards) in enumerate(shards_by_path.items()):
                children[path[:-1]].append(
                    {
                        "name": "/".join(map(str, path)),
                        "weight": sum(shard.weight for shard in shards),
                        "number": path[-1] if depth == 3 else node_idx,
                        "shards": len(shards),
                        "vacant": sum(shard.vacant for shard in shards),
                    }
                )
            yield [children[parent] for parent in parents]
            parents = list(shards_by_path)


def _extend_paths(paths: Column, children: Column, key: Column) -> Column:
    """Extend each path to each child, adding the child's excess cost over the best child."""

    def compute_cost(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(child["name"], key), 12) + 0.5) / 2.0**52
        child_fields = (
            child[name].alias(name) for name in ("number", "shards", "vacant")
        )
        return struct((-ln(uniform) / child["weight"]).alias("loss"), *child_fields)

    def extend_path(path: Column) -> Column:
        def accumulate_loss(costs: Column) -> Column:
            offset = path["loss"] - costs[0]["loss"]
            return transform(
                costs, lambda cost: cost.withField("loss", cost["loss"] + offset)
            )

        return _evaluate_once(
            sort_array(transform(children[path["number"]], compute_cost)),
            accumulate_loss,
        )

    return flatten(transform(paths, extend_path))


def _prune_paths(paths: Column) -> Column:
    """Keep the best path to a fully active subtree and all paths to partially active ones.

    A subtree with no vacancies adds no further loss, so only the best such path can be selected.
    """
    fully_active = F.filter(paths, lambda path: path["vacant"] == 0)
    partially_active = F.filter(
        paths, lambda path: path["vacant"].between(1, path["shards"] - 1)
    )
    return concat(F.slice(sort_array(fully_active), 1, 1), partially_active)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, replacing those columns if present.

    Slots are contiguous from 0 in a deterministic pseudo-random order, so each shard is already
    shuffled for training. Rows with the same key, including null, get distinct slots in the same
    shard; pass ``tie_break`` columns if their order matters. Empty input gives empty output.
    """
    sharded_df = wrap_input_row(
        df,
        ["shard", "slot"],
        shard=tree.locate(col(key)),
        identity=struct(key, *tie_break),
    )
    return with_shuffled_row_number(sharded_df, "shard", ["identity"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_part: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory as ``shard=S/part=P``, sorted by slot."""
    (
        sharded_df.withColumn("part", floor(col("slot") / rows_per_part))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(output_dir)
    )
