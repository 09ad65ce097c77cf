"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from stockflow.plans.stock import on_hand
from stockflow.sources.masters import read_export
from stockflow.sources.tables import read_table
from tests.support import JOBS, get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings("spark.sql.maxMetadataStringLength", 2000)


def find_ledger_scan(plan: str) -> str:
    (scan,) = [line for line in plan.splitlines() if "stock_movements.parquet" in line]
    return scan


def test_on_hand_prunes_columns_and_aggregates_before_joins(spark, small, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(on_hand(*read_export(spark, small)))
    scan = find_ledger_scan(plan)
    assert re.findall(r"(\w+):", scan.split("struct<")[1]) == [
        "product_id",
        "location_id",
        "qty",
        "created_at",
    ]
    nodes_above_scan = plan[: plan.index(scan)].splitlines()[-2:]
    assert "partial_sum" in nodes_above_scan[0]
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            "discrepancy_watch",
            "Or(GreaterThanOrEqual(qty,10),LessThanOrEqual(qty,-10))",
        ),
        ("outbound_velocity", "EqualTo(type,out)"),
        ("transfer_matching", "StringStartsWith(reference_no,TR-)"),
        ("reorder_point_review", "GreaterThanOrEqual(created_at,2025-04-01T00:00)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, small, job, pushed):
    assert pushed in find_ledger_scan(get_physical_plan(JOBS[job](spark, small)))


def test_recent_movements_avoids_global_sort(spark, small):
    plan = get_physical_plan(JOBS["recent_movements"](spark, small))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "propose_opening_stock",
        "rebalance_stock",
        "product_as_of",
        "feed_outages",
        "stock_as_of",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(spark, small, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(JOBS[job](spark, small))
    )


def test_skew_join_splits_hot_product_when_broadcast_is_disabled(
    spark, large, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 100)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    velocity_df = JOBS["outbound_velocity"](spark, large)
    velocity_df.toArrow()
    assert "skew=true" in get_physical_plan(velocity_df)
