"""Test CDC feed audits and history jobs against hand-computed results, including boundary cases."""

import datetime as dt

from stockflow.schemas import CHANGE_TABLES
from tests.plain_avro import EPOCH, frame_message
from tests.support import JOBS
from tests.workshop import BELT, FILTER, OIL, TABLES, at, change, envelope, movement

SITE = TABLES["warehouses"][0]
BIN = TABLES["locations"][0]
PRODUCT = TABLES["products"][1]
MASTER_CHANGES = {
    CHANGE_TABLES[table]: [change(row, row["id"], "r") for row in TABLES[table]]
    for table in ("warehouses", "locations", "products")
}
ONE_MICROSECOND = dt.timedelta(microseconds=1)


def belt_movement(movement_id: int, qty: int, kind: str = "in", **overrides) -> dict:
    return movement(movement_id, BELT, "JKT", kind, qty, **overrides)


def commit_metadata(commit_time: dt.datetime, offset_ms: int = 0) -> dict:
    return {
        "__source_ts_ms": (commit_time - EPOCH) // dt.timedelta(milliseconds=1)
        + offset_ms
    }


def test_profile_changes(worked):
    insert = change(belt_movement(1, 5), 1, **commit_metadata(at(9)))
    other_changes = [
        change(belt_movement(n, 5), n, op)
        for n, op in enumerate(["c", "u", "d", "C", None], 2)
    ]
    other_changes.append(change(belt_movement(3, 6), 9, "u"))
    movements = [insert, insert, *other_changes]
    warehouses = [change(SITE, 1, "r")]
    assert worked(
        "profile_changes", movement_changes=movements, warehouse_changes=warehouses
    ) == [
        ("stock_movements", "delete", 1, 1, 1, 0, at(10), at(10)),
        ("stock_movements", "insert", 3, 2, 2, 1, at(9), at(9, 20)),
        ("stock_movements", "unknown", 2, 2, 2, 0, at(10, 20), at(10, 40)),
        ("stock_movements", "update", 2, 2, 1, 0, at(9, 40), at(9, 40)),
        ("warehouses", "snapshot", 1, 1, 1, 0, at(8), at(8)),
    ]


def test_audit_contract(worked):
    rows = [
        belt_movement(1, 0, "out", reference_no="\U0001f600" * 100),
        belt_movement(2, 1, "out", created_at=None),
        belt_movement(3, -1, reference_no="x" * 101),
        belt_movement(4, 1, "OUT"),
        belt_movement(5, -1, "adjustments"),
    ]
    movements = [change(row, row["id"]) for row in rows * 2] + [
        change(belt_movement(6, 0, ""), 6, "d")
    ]
    products = [
        change(
            PRODUCT, 1, sku="s" * 50, unit="u" * 21, barcode="b" * 65, name="n" * 256
        )
    ]
    assert worked(
        "audit_contract",
        movement_changes=movements,
        product_changes=products,
        warehouse_changes=[
            change(SITE, 1, code="c" * 20),
            change(SITE, 2, code="c" * 21),
        ],
        proposed_movements=[
            {"line_id": 7, "plan_id": 1, "sku": "s" * 51, "warehouse_code": ""}
        ],
    ) == [
        ("movement_changes", 2, "created_at", "required"),
        ("movement_changes", 2, "qty", "sign"),
        ("movement_changes", 3, "qty", "sign"),
        ("movement_changes", 3, "reference_no", "length"),
        ("movement_changes", 4, "type", "enum"),
        ("movement_changes", 5, "type", "enum"),
        ("movement_changes", 5, "type", "length"),
        ("product_changes", 1, "barcode", "length"),
        ("product_changes", 1, "name", "length"),
        ("product_changes", 1, "unit", "length"),
        ("proposed_movements", 7, "qty", "required"),
        ("proposed_movements", 7, "sku", "length"),
        ("proposed_movements", 7, "type", "required"),
        ("warehouse_changes", 2, "code", "length"),
    ]


def test_audit_keys(worked):
    warehouses = [
        change(SITE, n, id=n, code=code)
        for n, code in enumerate(["A", "A", "a", "a"], 1)
    ]
    locations = [
        change(BIN, n, id=n, warehouse_id=warehouse_id)
        for n, warehouse_id in enumerate([1, 1, 2, 4], 1)
    ]
    product_keys = [("X", None), ("X", None), ("X ", "42"), ("Y", "42")]
    products = [
        change(PRODUCT, n, id=n, sku=sku, barcode=barcode)
        for n, (sku, barcode) in enumerate(product_keys)
    ]
    orphan = belt_movement(2, 1, product_id=-8, location_id=9)
    assert worked(
        "audit_keys",
        warehouse_changes=[*warehouses, change(warehouses[3], 9, "d")],
        location_changes=locations,
        product_changes=products,
        movement_changes=[change(belt_movement(1, 1), 1), change(orphan, 2)],
    ) == [
        ("locations", 1, "duplicate_code", "JKT-A-01"),
        ("locations", 2, "duplicate_code", "JKT-A-01"),
        ("locations", 4, "missing_warehouse", "4"),
        ("products", 0, "duplicate_sku", "X"),
        ("products", 1, "duplicate_sku", "X"),
        ("products", 2, "duplicate_barcode", "42"),
        ("products", 3, "duplicate_barcode", "42"),
        ("stock_movements", 2, "missing_location", "9"),
        ("stock_movements", 2, "missing_product", "-8"),
        ("warehouses", 1, "duplicate_code", "A"),
        ("warehouses", 2, "duplicate_code", "A"),
    ]


def test_audit_schema_coverage(worked):
    topic = "depot.public.products"
    values = [
        frame_message(1, b""),
        frame_message(1, b"x"),
        frame_message(2**32 - 1, b""),
        frame_message(1, b"", 1),
        None,
    ]
    records = [
        {"topic": topic, "msg_offset": n, "value_b64": v} for n, v in enumerate(values)
    ]
    records += [records[0], records[0] | {"topic": "other"}]
    registry = [{"schema_id": 1, "subject": f"{topic}-value"}]
    registry.append({"schema_id": 2, "subject": "depot.public.locations.Value"})
    assert worked(
        "audit_schema_coverage", topic_records=records, schema_registry=registry
    ) == [
        ("depot.public.locations", None, 0, False, None, "MISS"),
        (topic, None, 2, False, None, "OK"),
        (topic, 1, 2, True, f"{topic}-value", "OK"),
        (topic, 2**32 - 1, 1, False, None, "OK"),
        ("depot.public.stock_movements", None, 0, False, None, "MISS"),
        ("depot.public.warehouses", None, 0, False, None, "MISS"),
        ("other", 1, 1, True, f"{topic}-value", None),
    ]


def test_audit_log_gaps(worked):
    renamed = PRODUCT | {"name": "Renamed"}
    log = [
        envelope(1, "c", after=belt_movement(1, 1)),
        envelope(2, "d", before={"id": 1}),
        envelope(3, "u", before={"id": 1}, after=belt_movement(1, 2)),
        envelope(4, "u", "products", before=renamed, after=renamed),
        envelope(5, "d", "products", before=renamed),
    ]
    assert worked("audit_log_gaps", change_envelopes=log * 2) == [
        ("products", 2, 4, "u", "unseen"),
        ("products", 2, 5, "d", "ok"),
        ("stock_movements", 1, 1, "c", "exists"),
        ("stock_movements", 1, 2, "d", "ok"),
        ("stock_movements", 1, 3, "u", "absent"),
    ]


def test_lossy_log_has_more_gaps_than_complete_log(spark, large):
    complete_gap_count, lossy_gap_count = (
        JOBS["audit_log_gaps"](spark, large, log_table).filter("status <> 'ok'").count()
        for log_table in ("change_envelopes", "lossy_envelopes")
    )
    assert lossy_gap_count > complete_gap_count


def test_reconcile_stock(worked):
    matching_row = movement(1, FILTER, "JKT", "in", 1)
    oil_row = movement(2, OIL, "JKT", "in", 2)
    export_rows = [
        matching_row,
        oil_row,
        belt_movement(3, 3),
        movement(4, BELT, "BPN", "in", 4),
    ]
    feed_rows = [
        matching_row,
        oil_row,
        belt_movement(3, 30),
        movement(5, BELT, "KDI", "in", 0),
    ]
    tables = MASTER_CHANGES | {
        "movement_changes": [change(row, row["id"]) for row in feed_rows]
    }
    min_stock_update = change(TABLES["products"][2], 9, "u", min_stock=16)
    tables["product_changes"] = [*tables["product_changes"], min_stock_update]
    assert worked("reconcile_stock", stock_movements=export_rows, **tables) == [
        ("BPN", BELT, "missing", None, 4, None, 40),
        ("JKT", BELT, "different", 30, 3, 40, 40),
        ("JKT", OIL, "different", 2, 2, 16, 15),
        ("KDI", BELT, "extra", 0, None, 40, None),
    ]


def test_reconcile_ledger(worked):
    inserted_rows = [
        belt_movement(1, 1),
        belt_movement(2, 2),
        belt_movement(3, 9, note=""),
        belt_movement(4, 4),
    ]
    changes = [
        *(change(row, row["id"]) for row in inserted_rows),
        change(belt_movement(2, 0), 5, "d"),
    ]
    export_rows = [
        belt_movement(1, 1),
        belt_movement(2, 2),
        belt_movement(3, 3, created_at=at(9, 40) + ONE_MICROSECOND),
    ]
    assert worked(
        "reconcile_ledger", stock_movements=export_rows, movement_changes=changes
    ) == [
        (2, "missing", None, None, 2),
        (3, "different", "qty,note,created_at", 9, 3),
        (4, "extra", None, 4, None),
    ]


def test_feed_outages(worked):
    events = [
        (at(1), {}),
        (at(2), {}),
        (at(4), commit_metadata(at(2))),
        (at(4), commit_metadata(at(3, 59))),
        (at(6), commit_metadata(at(4), 1)),
        (at(6, 30), commit_metadata(at(5, 59), -1)),
        (at(7, 30) + ONE_MICROSECOND, {}),
    ]
    rows = [
        change(belt_movement(n, 1), n, rowtime=ts, **metadata)
        for n, (ts, metadata) in enumerate(events)
    ]
    assert worked("feed_outages", movement_changes=rows * 2) == [
        (at(2), at(4), 0, "quiet"),
        (at(4), at(6), 2, "outage"),
        (at(6, 30), at(7, 30) + ONE_MICROSECOND, 0, "quiet"),
    ]


def test_product_as_of(worked):
    products = [
        change(PRODUCT, 1, rowtime=at(2)),
        change(PRODUCT, 3, "u", rowtime=at(3), min_stock=3),
        change(PRODUCT, 2, "u", rowtime=at(4), min_stock=2),
        change(PRODUCT, 4, "d", rowtime=at(6)),
    ]
    timestamps = [at(2) - ONE_MICROSECOND, at(2), at(5), at(6)]
    movements = [
        change(belt_movement(n, 1), n, rowtime=ts)
        for n, ts in enumerate(timestamps, 11)
    ]
    movements += [movements[1], change(belt_movement(11, 2), 20, "u")]
    assert worked(
        "product_as_of", product_changes=products, movement_changes=movements
    ) == [
        (11, 11, 2, 1, timestamps[0], None, None, None, None),
        (12, 12, 2, 1, timestamps[1], 1, BELT, "PCS", 40),
        (13, 13, 2, 1, timestamps[2], 3, BELT, "PCS", 3),
        (14, 14, 2, 1, timestamps[3], None, None, None, None),
    ]


def test_product_history(worked):
    events = [("c", None), ("u", None), ("u", ""), ("d", ""), ("c", "")]
    rows = [
        change(PRODUCT, n, op, barcode=barcode, rowtime=at(n))
        for n, (op, barcode) in enumerate(events, 1)
    ]
    assert worked("product_history", product_changes=rows * 2) == [
        (2, 1, BELT, "Belt", "PCS", None, 40, at(1), at(3), False),
        (2, 2, BELT, "Belt", "PCS", "", 40, at(3), at(4), False),
        (2, 3, BELT, "Belt", "PCS", "", 40, at(5), None, True),
    ]


def test_alert_changelog(worked):
    movements = [
        change(belt_movement(n, qty), n)
        for n, qty in {2: 41, 3: -1, 4: 0, 5: -20, 7: -20}.items()
    ]
    products = [
        change(PRODUCT, 1),
        change(PRODUCT, 7, "u", min_stock=19),
        change(PRODUCT, 8, "d"),
    ]
    assert worked(
        "alert_changelog", movement_changes=movements, product_changes=products
    ) == [
        (1, 2, 3, "movement", "upsert", 40, 40, "WARNING"),
        (1, 2, 5, "movement", "upsert", 20, 40, "CRITICAL"),
        (1, 2, 7, "movement", "upsert", 0, 19, "STOCKOUT"),
        (1, 2, 7, "product", "tombstone", 20, 19, None),
        (1, 2, 8, "product", "tombstone", 0, 0, None),
    ]


def test_ledger_retractions_and_change_trail(worked):
    events = [
        ("d", belt_movement(1, 0)),
        ("c", belt_movement(1, 5)),
        ("u", belt_movement(1, 7, location_id=2, note="")),
    ]
    events += [("d", belt_movement(1, 0)), ("c", belt_movement(1, 9))]
    rows = [change(row, n, op) for n, (op, row) in enumerate(events, 1)] * 2
    assert worked("ledger_retractions", movement_changes=rows) == [
        (2, "add", 1, 2, 1, 5),
        (3, "add", 1, 2, 2, 7),
        (3, "retract", 1, 2, 1, -5),
        (4, "retract", 1, 2, 2, -7),
        (5, "add", 1, 2, 1, 9),
    ]
    assert worked("change_trail", movement_changes=rows) == [
        ("stock_movements", 3, "location_id", 1, "1", "2", at(9)),
        ("stock_movements", 3, "note", 1, None, "", at(9)),
        ("stock_movements", 3, "qty", 1, "5", "7", at(9)),
    ]


def test_stock_as_of(worked):
    march, april, may, june = (dt.datetime(2025, month, 1) for month in range(3, 7))
    renamed = change(PRODUCT, 5, sku="X", rowtime=may)
    corrected = belt_movement(1, 7, created_at=april)
    assert worked(
        "stock_as_of",
        warehouse_changes=[change(SITE, 1, rowtime=march)],
        location_changes=[change(BIN, 1, rowtime=march)],
        product_changes=[change(PRODUCT, 1, rowtime=march), renamed],
        movement_changes=[
            change(belt_movement(1, 5), 2, rowtime=april - ONE_MICROSECOND),
            change(corrected, 3),
        ],
    ) == [
        (april, "JKT", BELT, 5, 40),
        (may, "JKT", BELT, 7, 40),
        (june, "JKT", "X", 7, 40),
    ]


def test_stream_transfer_arrivals(worked):
    week = dt.timedelta(hours=168)
    legs = [
        ("out", -5, at(9)),
        ("in", 1, at(9) - ONE_MICROSECOND),
        ("in", 2, at(9)),
        ("in", 3, at(9) + week),
    ]
    legs += [
        ("in", 4, at(9) + week + ONE_MICROSECOND),
        ("out", -6, at(10) + week),
        ("out", -7, None),
    ]
    rows = [
        change(belt_movement(n, qty, kind, created_at=ts, reference_no="TR-1"), n)
        for n, (kind, qty, ts) in enumerate(legs, 1)
    ]
    assert worked("stream_transfer_arrivals", movement_changes=rows * 2) == [
        (1, 3, "TR-1", 2, at(9), at(9), 5, 2),
        (1, 4, "TR-1", 2, at(9), at(9) + week, 5, 3),
        (6, None, "TR-1", 2, at(10) + week, None, 6, None),
    ]


def test_stream_late_movements(worked):
    rows = [
        change(belt_movement(1, 1), 1, rowtime=at(9, 10)),
        change(belt_movement(1, 1), 2, rowtime=at(9, 10) + ONE_MICROSECOND),
        change(belt_movement(1, 1), 3, rowtime=at(9, 11), **commit_metadata(at(9, 10))),
        change(
            belt_movement(1, 1), 4, rowtime=at(9, 11), **commit_metadata(at(9, 10), 1)
        ),
        change(belt_movement(1, 1), 5, "r", rowtime=at(12)),
    ]
    assert worked("stream_late_movements", movement_changes=rows * 2) == [
        (2, 1, 1, 600_000_001, "unknown"),
        (3, 1, 1, 660_000_000, "feed"),
        (4, 1, 1, 660_000_000, "backdated"),
    ]


def test_stream_discrepancies(worked):
    rows = [
        change(belt_movement(n, qty, "adjust"), n)
        for n, qty in enumerate([10, -10, 9, -9], 1)
    ]
    rows += [
        change(belt_movement(5, 50, "Adjust"), 5),
        change(belt_movement(1, 99, "adjust"), 6, "u"),
    ]
    assert worked("stream_discrepancies", movement_changes=rows * 2) == [
        (1, 1, "JKT", BELT, "Belt", 10, None, None, at(9)),
        (2, 2, "JKT", BELT, "Belt", -10, None, None, at(9, 20)),
    ]


def test_stream_sliding_velocity(worked):
    rows = [
        change(belt_movement(n, -n, "out"), n, rowtime=ts)
        for n, ts in ((1, at(18) - ONE_MICROSECOND), (2, at(18)))
    ]
    window_starts = [at(0) + dt.timedelta(hours=hours) for hours in range(-6, 19, 6)]
    window_totals = [(1, 1), (3, 2), (3, 2), (3, 2), (2, 1)]
    assert worked("stream_sliding_velocity", movement_changes=rows) == [
        (start, start + dt.timedelta(days=1), "JKT", BELT, *totals)
        for start, totals in zip(window_starts, window_totals)
    ]


def test_stream_top_movers(worked):
    lines = [(OIL, -5), (BELT, -5), (FILTER, -9), (FILTER, 9)]
    rows = [
        change(movement(n, sku, "JKT", "out", qty), n)
        for n, (sku, qty) in enumerate(lines)
    ]
    assert worked("stream_top_movers", movement_changes=rows) == [
        (at(0).date(), "JKT", 1, BELT, 5),
        (at(0).date(), "JKT", 2, OIL, 5),
    ]
