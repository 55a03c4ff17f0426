from collections import Counter

import pytest
from pyspark.sql.functions import col

from pricetide.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpora import (
    make_documents,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support.rows import collect_sorted, create_df

NUM_KEYS = 40_000


def collect_shard_assignments(spark, *trees: ShardTree) -> list[tuple]:
    return (
        spark.range(NUM_KEYS)
        .select(*(tree.locate(col("id")) for tree in trees))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = [
        Shard("a", "1", 7, 1),
        Shard("a", "1", 3, 4),
        Shard("a", "2", 5, 2),
        Shard("b", "1", 0, 3),
    ]
    shard_sizes = Counter(
        shard for (shard,) in collect_shard_assignments(spark, ShardTree(shards))
    )
    assert shard_sizes == {
        s.number: pytest.approx(NUM_KEYS * s.weight / 10, rel=0.05) for s in shards
    }


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark):
    rows = collect_shard_assignments(
        spark, *(ShardTree.regular(count) for count in range(7, 12))
    )
    for step, new_shard in enumerate(range(7, 11)):
        assert {row[step + 1] for row in rows if row[step] != row[step + 1]} == {
            new_shard
        }
        expected_size = pytest.approx(NUM_KEYS / (new_shard + 1), rel=0.06)
        assert Counter(row[step + 1] for row in rows) == dict.fromkeys(
            range(new_shard + 1), expected_size
        )


def test_increasing_shard_weight_moves_keys_only_towards_that_shard(spark):
    before = ShardTree.regular(12)
    after = ShardTree(
        s._replace(weight=3.0) if s.number == 0 else s for s in before.shards
    )
    moves = {
        (old, new)
        for old, new in collect_shard_assignments(spark, before, after)
        if old != new
    }

    def tree_distance(shard: int) -> int:
        return (shard >= 1) + (shard >= 2) + (shard >= 4)

    assert moves and all(tree_distance(new) < tree_distance(old) for old, new in moves)


def test_null_and_duplicate_keys_are_colocated_and_slots_are_contiguous(spark):
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        [(None, None), (5, "")] * 20 + [(6, "x" * 10**6)],
    )
    sharded_df = assign_shards(
        with_clashing_columns(docs_df, "shard", "slot"),
        ShardTree.regular(8),
        tie_break=["text"],
    )
    actual = collect_sorted(sharded_df, "shard", "slot", "doc_id")
    shard_sizes = Counter(shard for shard, _, _ in actual)
    assert [row[:2] for row in actual] == [
        (s, n) for s in sorted(shard_sizes) for n in range(shard_sizes[s])
    ]
    assert (
        len(actual) == 41 and len({(shard, doc_id) for shard, _, doc_id in actual}) == 3
    )
    assert preserves_clashing_columns(sharded_df)


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents(spark, ["text"] * 60), ShardTree.regular(2)
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_part=20)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(stored_df, *sharded_df.columns) == collect_sorted(sharded_df)
    assert stored_df.where("part != slot DIV 20").isEmpty()


def test_handles_empty_input_and_rejects_invalid_trees(spark):
    assert assign_shards(make_documents(spark, []), ShardTree.regular(8)).isEmpty()
    for shards in (
        [],
        [Shard("a", "a", 0, 0)],
        [Shard("a", "a", 0), Shard("b", "b", 0)],
    ):
        with pytest.raises(ValueError):
            ShardTree(shards)
