"""Tests for the generic operators, checked against brute-force results."""

import itertools
import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockflow.operators.changelog import changes_between, current_state, reconcile
from stockflow.operators.cooccurrence import ItemGroups
from stockflow.operators.graphs import connected_components, nearest_origins
from stockflow.operators.numbering import add_sequential_ids
from stockflow.operators.running import (
    MAX_CUTS,
    MIN_SLICE_SETTING,
    Ordering,
    partition_max,
    running_max,
    previous_non_null,
    running,
    total,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("min_slice_rows", [1, 16, 10**6])
def test_running_aggregates_are_independent_of_slice_size(
    spark, settings, keys, min_slice_rows
):
    settings(MIN_SLICE_SETTING, min_slice_rows)
    choice = random.Random(1).choice
    rows = [
        (choice(["hot"] * 5 + ["a", "", None]), choice([None, 1, 1, 1, n]), n, value)
        for n in range(600)
        for value in [choice([None] * 30 + list(range(-5, 6)))]
    ]
    partitions = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1:3])):
        partitions[row[0] if keys else None].append(row)
    expected = []
    for partition in partitions.values():
        max_value = max(
            (row[3] for row in partition if row[3] is not None), default=None
        )
        seen = []
        for *_, row_id, value in partition:
            previous_value = seen[-1] if seen else None
            seen += [] if value is None else [value]
            expected.append(
                (row_id, sum(seen), max(seen, default=None), previous_value, max_value)
            )

    value = F.col("value")
    measures = {
        "a": total(value),
        "b": running_max(value),
        "c": previous_non_null(value),
        "d": partition_max(value),
    }
    df = spark.createDataFrame(rows, "key string, time int, id int, value int")
    result_df = running(df, keys, ["time", "id"], **measures)
    assert collect_sorted_rows(result_df, "id", *measures) == sorted(expected)


def test_skewed_key_is_split_when_all_timestamps_tie(spark):
    row_count = 600_000
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(row_count).withColumns(
        {"key": skewed_key, "time": F.lit(None).cast("int")}
    )
    sliced_df = Ordering(df, ["key"], ["time", "id"]).running(df, place=total(F.lit(1)))
    max_slice_rows = (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < row_count / 12
    assert sliced_df.filter("key = -1 AND place != id / 3 + 1").isEmpty()


def test_query_planning_stays_fast_at_max_slice_count(spark, settings):
    settings(MIN_SLICE_SETTING, 1)
    settings("spark.sql.shuffle.partitions", MAX_CUTS)
    df = spark.range(20_000).withColumn("key", F.col("id") % 1)
    ordering = Ordering(df, ["key"], ["id"])
    start = time.monotonic()
    sliced_df = ordering.running(df, place=total(F.lit(1)))
    assert sliced_df.filter("place != id + 1").isEmpty()
    assert time.monotonic() - start < 30
    assert 8192 < sliced_df.agg(F.max("_slice")).first()[0] <= MAX_CUTS


def test_sequential_ids_are_consecutive_and_deterministic(spark):
    df = spark.range(0, 9000, 3)
    first_run_df, row_count = add_sequential_ids(df, "id", "number", start=2**40)
    second_run_df, _ = add_sequential_ids(
        df.repartition(5), "id", "number", start=2**40
    )
    assert row_count == 3000
    assert collect_sorted_rows(first_run_df, "number") == [
        (2**40 + n,) for n in range(3000)
    ]
    assert collect_sorted_rows(first_run_df) == collect_sorted_rows(second_run_df)


@pytest.mark.parametrize(
    ("min_shared", "small_group"), [(1, 3), (2, 1), (3, 4), (3, 64), (5, 6)]
)
def test_frequent_pairs_are_exact_for_any_group_size_threshold(
    spark, min_shared, small_group
):
    rng = random.Random(min_shared)
    groups = [rng.sample(range(40), rng.choice([1, 2, 3, 5, 9, 30])) for _ in range(30)]
    pair_counts = Counter(
        pair for items in groups for pair in itertools.combinations(sorted(items), 2)
    )
    members_df = spark.createDataFrame(
        [(str(n), item) for n, items in enumerate(groups) for item in items],
        "group string, item long",
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    assert (
        collect_sorted_rows(
            ItemGroups(members_df, small_group).frequent_pairs(min_shared)
        )
        == expected
    )


@pytest.mark.parametrize(("min_percent", "max_withheld"), [(50, 32), (65, 3)])
def test_frequent_pairs_are_exact_with_jaccard_threshold(
    spark, monkeypatch, min_percent, max_withheld
):
    monkeypatch.setattr("stockflow.operators.cooccurrence.MAX_WITHHELD", max_withheld)
    rng = random.Random(min_percent)
    groups = [rng.sample(range(40), rng.choice([1, 2, 3, 9, 34])) for _ in range(70)]
    item_counts = Counter(itertools.chain.from_iterable(groups))
    pair_counts = Counter(
        pair for items in groups for pair in itertools.combinations(sorted(items), 2)
    )
    expected = sorted(
        (a, b, count)
        for (a, b), count in pair_counts.items()
        if count >= 3
        and 100 * count >= min_percent * (item_counts[a] + item_counts[b] - count)
    )
    members_df = spark.createDataFrame(
        [(n, item) for n, items in enumerate(groups) for item in items],
        "group long, item long",
    )
    assert 0 < len(expected) < len(pair_counts)
    assert (
        collect_sorted_rows(ItemGroups(members_df, 4).frequent_pairs(3, min_percent))
        == expected
    )


def test_frequent_items_sharing_only_a_few_large_groups_are_not_paired(spark):
    # All items share three large groups. Items 0 and 1 share four more; the rest have four each.
    small_group_ids = [F.lit(3 + n) + 4 * F.greatest("id", F.lit(1)) for n in range(4)]
    group_col = F.explode(F.array(*map(F.lit, range(3)), *small_group_ids))
    members_df = spark.range(50_000).select(
        group_col.alias("group"), F.col("id").alias("item")
    )
    assert collect_sorted_rows(
        ItemGroups(members_df).frequent_pairs(3, min_percent=50)
    ) == [(0, 1, 7)]


def test_large_groups_are_counted_without_generating_all_pairs(spark):
    large_groups_df = spark.range(200_000).select(
        F.explode(F.lit(["x", "y"])).alias("group"), "id"
    )
    small_group_df = spark.createDataFrame([("z", 1), ("z", 2), ("z", -1)])
    groups = ItemGroups(
        large_groups_df.union(small_group_df)
        .union(small_group_df)
        .toDF("group", "item")
    )
    assert groups.count() == 3
    assert collect_sorted_rows(groups.frequent_pairs(3)) == [(1, 2, 3)]


@pytest.mark.parametrize("task_edges", [0, 200, 10_000])
def test_connected_components_on_chain_star_and_cycle_graphs(spark, task_edges):
    chain = random.Random(1).sample(range(1500), 1500)
    edges = [*itertools.pairwise(chain), *((5000, n) for n in range(4000, 4200))]
    edges += [(-1, -2), (-2, -3), (-3, -1)]
    expected = [(n, 0) for n in chain] + [(n, 4000) for n in [*range(4000, 4200), 5000]]
    expected += [(n, -3) for n in (-1, -2, -3)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_edges
    )
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_nearest_origins_handles_cycles_and_breaks_ties_by_lowest_origin(spark):
    endpoints_by_hub = {
        "a": ([1, 2], [3]),
        "b": ([3], [4, 1]),
        "c": ([4], [5]),
        "d": ([6], [5]),
    }
    edges = [
        ("g", node, hub, is_sender)
        for hub, endpoints in endpoints_by_hub.items()
        for nodes, is_sender in zip(endpoints, (True, False))
        for node in nodes
    ]
    reachable_df = nearest_origins(
        spark.createDataFrame(
            [("g", 2), ("g", 1), ("h", 6)], "graph string, node long"
        ),
        spark.createDataFrame(
            edges, "graph string, node long, hub string, is_sender boolean"
        ),
        ["graph"],
    )
    assert collect_sorted_rows(reachable_df, "node", "hops", "origin") == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 1),
        (4, 2, 1),
        (5, 3, 1),
        (6, 0, 6),
    ]


def test_out_of_order_change_does_not_restore_deleted_row(spark):
    changes_df = spark.createDataFrame(
        [
            (1, 5, "true", None),
            (1, 2, "false", "a"),
            (2, 3, "false", "b"),
            (2, 4, None, None),
        ],
        "id long, __seq long, __deleted string, value string",
    )
    assert collect_sorted_rows(current_state(changes_df, ["value"])) == [(2, None)]


def test_diffs_distinguish_null_values_from_missing_rows(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a")], "id int, value string"
    )
    new_df = spark.createDataFrame(
        [(1, None), (3, None), (4, None)], "id int, value string"
    )
    assert collect_sorted_rows(
        changes_between(old_df, new_df, ["id"]), "id", "tombstone"
    ) == [
        (2, True),
        (3, False),
        (4, False),
    ]
    assert collect_sorted_rows(reconcile(old_df, new_df, ["id"]), "id", "status") == [
        (2, "extra"),
        (3, "different"),
        (4, "missing"),
    ]
