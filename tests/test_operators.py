import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, last, spark_partition_id

from pricetide.operators import edit_links, keyed
from pricetide.operators.asof import asof_join
from pricetide.operators.components import connected_components
from pricetide.operators.periods import collapse_into_periods
from pricetide.operators.quantiles import exact_median
from pricetide.operators.skew import lookup_join
from pricetide.operators.timeline import Timeline
from tests.support import by_hand
from tests.support.rows import collect_sorted, create_df, sort_rows

SCHEMA = "key string, time int, value int"


def make_skewed_rows(seed: int, num_rows: int = 400) -> list[tuple]:
    """Generate rows with about 50% on one hot key, 25% null keys and long runs of null values."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(60)}"]),
            time,
            None if 100 < time < 300 or rng.random() < 0.3 else rng.randrange(3),
        )
        for time in range(num_rows)
    ]


def group_by_label(labels) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in labels:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def test_sliced_timeline_matches_standard_window_functions(spark, hot_keys):
    df = create_df(spark, SCHEMA, make_skewed_rows(1))
    value_col = col("value")
    timeline = Timeline.of(df, ["key"], ["time"])
    slice_counts_df = timeline.sliced.where("key = 'hot'").groupBy("_slice").count()
    assert max(count for _, count in collect_sorted(slice_counts_df)) < 80

    actual = (
        timeline.with_previous("previous", value_col)
        .with_next("next", value_col)
        .where(expr("time % 3 > 0 AND time NOT BETWEEN 150 AND 280"))
        .with_running("so_far", col("time"))
        .with_total("total", col("time"))
    )
    window = Window.partitionBy("key").orderBy("time")
    expected_df = (
        df.withColumn(
            "previous", last(value_col, True).over(window.rowsBetween(-999, -1))
        )
        .withColumn("next", first(value_col, True).over(window.rowsBetween(1, 999)))
        .where("time % 3 > 0 AND time NOT BETWEEN 150 AND 280")
        .withColumn("so_far", F.sum("time").over(window))
        .withColumn("total", F.sum("time").over(Window.partitionBy("key")))
    )
    assert collect_sorted(actual.rows) == collect_sorted(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join_and_spreads_hot_key_across_partitions(
    spark, hot_keys, how
):
    df = create_df(spark, SCHEMA, make_skewed_rows(9))
    lookup_keys = ["hot", *(f"cold{n}" for n in range(30))]
    lookup_df = create_df(
        spark, "key string, label string", [(key, key.upper()) for key in lookup_keys]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], row_id="time", how=how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    partition_assignments = collect_sorted(
        joined_df.select(spark_partition_id(), "key")
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(
            {
                partition_id
                for partition_id, key in partition_assignments
                if key == "hot"
            }
        )
        > 4
    )


def test_new_period_starts_when_value_changes(spark, hot_keys):
    rows = make_skewed_rows(2)
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = (row for row in rows if row[0] == key)
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for period_number, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append(
                (key, period_number, run[0][2], run[0][1], end_time, len(run))
            )
    actual_df = collapse_into_periods(
        create_df(spark, SCHEMA, rows), ["key"], ["time"], ["value"], count_rows=True
    )
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_asof_join_matches_latest_row_at_or_before_left_time(spark, hot_keys):
    rng = random.Random(3)
    left_rows = [
        (rng.choice("aaabc"), rng.choice([7, rng.randrange(20)]), i) for i in range(200)
    ]
    right_rows = [(rng.choice("abd"), rng.randrange(3, 20), i) for i in range(40)]
    expected = [
        (
            key,
            time,
            i,
            *max(
                (r[1:] for r in right_rows if r[0] == key and r[1] <= time),
                default=[None] * 2,
            ),
        )
        for key, time, i in left_rows
    ]
    actual_df = asof_join(
        create_df(spark, "key string, time int, line int", left_rows),
        create_df(spark, "key string, quoted int, quote int", right_rows),
        ["key"],
        ("time", "line"),
        ("quoted", "quote"),
    )
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_exact_median(spark, hot_keys):
    rng = random.Random(4)
    groups = {
        f"k{n}": [rng.randrange(n + 1) for _ in range(n)]
        for n in (*range(1, 9), 200, 301)
    }
    rows = [
        (key, 0, value) for key, values in groups.items() for value in (*values, None)
    ]
    medians_df = exact_median(create_df(spark, SCHEMA, rows), ["key"], "value")
    assert dict(collect_sorted(medians_df)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


@pytest.mark.parametrize("incoming_rows", [4, keyed.MAX_BROADCAST_KEYS + 1])
def test_filter_keeps_only_new_keys_or_strictly_newer_rows(spark, incoming_rows):
    stored_df = create_df(
        spark, SCHEMA, [(key, 5, 0) for key in ("newer", "equal", "older", "other")]
    )
    incoming_df = create_df(
        spark,
        SCHEMA,
        [("newer", 6, 1), ("equal", 5, 1), ("older", 4, 1), ("new", 1, 1)],
    )
    pruned_df = keyed.narrowed_to(stored_df, incoming_df, ["key"], incoming_rows)
    assert pruned_df.count() == (3 if incoming_rows == 4 else 4)
    accepted_df = keyed.filter_new_or_updated_rows(
        incoming_df, pruned_df, ["key"], ["time"]
    )
    assert collect_sorted(accepted_df, "key") == [("new",), ("newer",)]


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(150)] + [(1000, 1001 + i) for i in range(200)]
    edges += [(2000 + rng.randrange(99), 2000 + rng.randrange(99)) for _ in range(40)]
    labels = collect_sorted(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    )
    nodes = sorted({node for edge in edges for node in edge})
    assert [node for node, _ in labels] == nodes
    assert group_by_label(labels) == by_hand.components(nodes, edges)


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(6)
    texts = {"", "x", "pq", "qp"} | {
        "".join(rng.choices("ab🔌", k=7)) for _ in range(150)
    }
    block_size = edit_links.BLOCK_SIZE
    lengths = (block_size - 1, block_size, block_size + 1, 2 * block_size, 3000)
    positions = (0, block_size - 1, block_size, 9999)
    for length, position, delete_count, insertion in itertools.product(
        lengths, positions, (0, 1), ("", "é", "éé")
    ):
        text = "".join(rng.choices("abcdef🔌", k=length))
        position = min(position, length - delete_count)
        texts |= {text, text[:position] + insertion + text[position + delete_count :]}
    texts = sorted(texts)

    edges = collect_sorted(
        edit_links.find_single_edit_edges(
            create_df(spark, "node bigint, text string", enumerate(texts))
        )
    )
    nodes = range(len(texts))
    pairs = itertools.combinations(nodes, 2)
    single_edit_pairs = [
        (a, b) for a, b in pairs if by_hand.is_one_edit_apart(texts[a], texts[b])
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= set(single_edit_pairs)
    assert by_hand.components(nodes, edges) == by_hand.components(
        nodes, single_edit_pairs
    )
