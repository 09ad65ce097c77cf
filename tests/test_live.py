"""Tests for live views over changing master data, end-to-end message framing and CDC resync."""

import datetime as dt
import json

import pytest
from stockflow.cdc.resync import run_resync_from_snapshot
from stockflow.schemas import MERGED_ROW_SCHEMA, CHANGE_TABLES, PAIR_KEY, ROW_SCHEMAS
from stockflow.sinks.keyed_table import KeyedTable
from stockflow.streaming.capture import run_capture_to_records
from stockflow.streaming.live import (
    run_live_discrepancies,
    run_live_velocity,
)
from tests import plain_avro
from tests.support import (
    add_rows,
    collect_sorted_rows,
    read_arrow_table,
    write_source,
)
from tests.workshop import BELT, TABLES, at, change, envelope, movement

HOSE = {"id": 4, "sku": "HOSE", "name": "Hose", "unit": "M", "min_stock": 10}


def test_live_views_reflect_late_arriving_product_and_master_data_changes(
    spark, tmp_path
):
    movement_types = enumerate(["out", "adjust"], 1)
    early_movements = [
        movement(n, BELT, "JKT", movement_type, -10, product_id=4)
        for n, movement_type in movement_types
    ]
    changes = {
        CHANGE_TABLES[table]: [change(row, row["id"]) for row in rows]
        for table, rows in (TABLES | {"stock_movements": early_movements}).items()
    }
    source = write_source(tmp_path / "source", changes)

    def apply_and_collect_keys(table: str, *rows) -> list[tuple]:
        add_rows(source, CHANGE_TABLES[table], rows)
        velocity_df = run_live_velocity(spark, source, f"{tmp_path}/velocity")
        discrepancies_df = run_live_discrepancies(
            spark, source, f"{tmp_path}/discrepancies"
        )
        assert set(collect_sorted_rows(velocity_df, "window_start", "qty_shipped")) <= {
            (at(9), 10)
        }
        assert collect_sorted_rows(velocity_df, *PAIR_KEY) == collect_sorted_rows(
            discrepancies_df, *PAIR_KEY
        )
        return collect_sorted_rows(velocity_df, *PAIR_KEY)

    assert apply_and_collect_keys("products") == []
    assert apply_and_collect_keys("products", change(HOSE, 10)) == [("JKT", "HOSE")]
    assert apply_and_collect_keys("products", change(HOSE, 11, "u", sku="TUBE")) == [
        ("JKT", "TUBE")
    ]
    code_update = change(TABLES["warehouses"][0], 12, "u", code="NEW")
    assert apply_and_collect_keys("warehouses", code_update) == [("NEW", "TUBE")]
    assert (
        apply_and_collect_keys("locations", change(TABLES["locations"][0], 13, "d"))
        == []
    )


def test_capture_quarantines_unencodable_records(spark, tmp_path):
    def make_registry_row(schema_id: int, subject: str, **field_types) -> dict:
        schema = {
            "fields": [
                {"name": name, "type": avro_type}
                for name, avro_type in field_types.items()
            ]
        }
        metadata = {"subject": f"depot.public.{subject}", "version_no": 1}
        return {"schema_id": schema_id, "schema_json": json.dumps(schema)} | metadata

    timestamp_type = ["null", {"type": "long", "logicalType": "timestamp-millis"}]
    registry = [
        make_registry_row(1, "warehouses-key", id="int"),
        make_registry_row(2, "warehouses-value", id="long"),
        make_registry_row(
            3,
            "warehouses.Value",
            code="string",
            created_at=timestamp_type,
            area=["null", "double"],
        ),
    ]
    created_at = dt.datetime(1970, 1, 1, microsecond=1999)
    warehouses = [
        {"id": 1, "code": "A", "created_at": created_at},
        {"id": 2},
        {"id": 2**40, "code": "B"},
    ]
    tables = {
        "warehouses": warehouses,
        "products": [HOSE],
        "change_envelopes": [envelope(9, "c")],
    }
    source = write_source(tmp_path / "source", tables | {"schema_registry": registry})
    records_df = run_capture_to_records(spark, source, f"{tmp_path}/target")
    assert collect_sorted_rows(records_df, "id", "value_b64") == [
        (1, plain_avro.frame_message(3, b"\x02A\x02\x02\x00"))
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/target/set_aside"), "fault", "id"
    ) == [
        ("no_image", None),
        ("no_schema", 4),
        ("unencodable", 2),
        ("unencodable", 2**40),
    ]


def reference_corrections(source: str) -> list[tuple]:
    corrections = []
    for table, change_table in CHANGE_TABLES.items():
        latest_by_id = {
            row["id"]: row
            for row in read_arrow_table(source, change_table)
            .sort_by("__seq")
            .to_pylist()
        }
        active_rows = (
            row for row in latest_by_id.values() if row["__deleted"] != "true"
        )
        replica = {
            row["id"]: {column: row[column] for column in ROW_SCHEMAS[table].names}
            for row in active_rows
        }
        snapshot = {
            row["id"]: row for row in read_arrow_table(source, table).to_pylist()
        }
        for key in {*replica, *snapshot}:
            before = replica.get(key)
            after = snapshot.get(key)
            if before != after:
                cdc_flags = (
                    ("u" if before else "c", "false") if after else ("d", "true")
                )
                corrections.append(
                    (
                        table,
                        key,
                        *cdc_flags,
                        *map((after or before).get, MERGED_ROW_SCHEMA.names[1:]),
                    )
                )
    return sorted(corrections)


def test_interrupted_resync_completes_on_rerun(spark, awkward, tmp_path, monkeypatch):
    def failing_replace(*args, **kwargs):
        raise OSError("the machine was lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "replace", failing_replace)
        run_resync_from_snapshot(spark, awkward, str(tmp_path))
    corrections_df = run_resync_from_snapshot(spark, awkward, str(tmp_path))
    assert collect_sorted_rows(corrections_df.drop("__seq")) == reference_corrections(
        awkward
    )
