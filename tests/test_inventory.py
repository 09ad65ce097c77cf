"""Tests for incremental change processing in the stock and alert service."""

import itertools
import time

import pytest
from pyspark.sql import functions as F
from stockflow.cdc.replica import Replica, ReplicaIndex
from stockflow.schemas import BIN_KEY, CHANGE_TABLES
from stockflow.sources.tables import inline_table
from tests.support import collect_sorted_rows, write_source
from tests.workshop import BELT, FILTER, TABLES, at, change, envelope, movement

SNAPSHOT = {
    table: [change(row, row["id"], "r") for row in rows]
    for table, rows in TABLES.items()
}
SHIPMENT = change(movement(10, BELT, "JKT", "out", -350), 101)
RESTOCK = change(movement(11, FILTER, "BPN", "in", 100), 102)
KEY_ONLY_ROW = {
    "id": 9,
    "product_id": 0,
    "location_id": 0,
    "type": "",
    "qty": 0,
    "user_id": 0,
}
HOSE = {"id": 4, "sku": "HOSE", "name": "Hose", "unit": "M", "min_stock": 10}

# (table, change event, expected stock by warehouse, expected alerts by warehouse). None is a tombstone.
STEPS = [
    ("stock_movements", SHIPMENT, {"JKT": 30}, {"JKT": "WARNING"}),
    ("stock_movements", RESTOCK, {"BPN": 112}, {"BPN": None}),
    (
        "products",
        change(TABLES["products"][1], 103, "u", min_stock=60),
        {"JKT": 30},
        {"JKT": "CRITICAL"},
    ),
    (
        "stock_movements",
        change(KEY_ONLY_ROW, 104, "d"),
        {"SFF": 30},
        {"SFF": "CRITICAL"},
    ),
    ("stock_movements", SNAPSHOT["stock_movements"][8], {}, {}),
    (
        "locations",
        change(TABLES["locations"][3], 106, "u", warehouse_id=2),
        {"SFF": None, "BPN": 142},
        {"SFF": None},
    ),
    (
        "warehouses",
        change(TABLES["warehouses"][2], 107, "u", name="Renamed"),
        {"KDI": 0},
        {"KDI": "STOCKOUT"},
    ),
    (
        "stock_movements",
        change(movement(12, BELT, "JKT", "in", 3, product_id=4), 108),
        {},
        {},
    ),
    ("products", change(HOSE, 109), {"JKT": 3}, {"JKT": "CRITICAL"}),
]


def write_change_source(source_dir) -> str:
    return write_source(
        source_dir, {CHANGE_TABLES[table]: rows for table, rows in SNAPSHOT.items()}
    )


def test_large_initial_batch_is_written_once_and_sorted_across_files(
    spark, tmp_path, settings
):
    settings("spark.sql.shuffle.partitions", 20)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ledger = Replica(spark, f"{tmp_path}/ledger", "stock_movements")
    time_index = ReplicaIndex(ledger, f"{tmp_path}/times", BIN_KEY, ["created_at"])
    changes = [change(movement(n % 200, BELT, "JKT", "in", n), n) for n in range(400)]
    ledger.apply(inline_table(spark, "movement_changes", changes))
    time_index.follow(0)
    assert not list(tmp_path.glob("*/merged"))
    assert collect_sorted_rows(ledger.live(), "id", "qty") == [
        (n, n + 200) for n in range(200)
    ]
    for table in (ledger.table, time_index.table):
        by_file = table.read().withColumn("file", F.input_file_name()).groupBy("file")
        id_ranges = collect_sorted_rows(
            by_file.agg(F.min("id"), F.max("id")).drop("file")
        )
        assert [n for low, high in id_ranges for n in range(low, high + 1)] == list(
            range(200)
        )
