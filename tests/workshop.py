"""Sample test data: four warehouses with one location each, three products and nine movements."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.masters import MasterTables
from stockflow.sources.tables import inline_table

FILTER = "FLT-OIL-1045"
BELT = "BLT-V-A55"
OIL = "LUB-HD40-20L"
SITE_IDS = {"JKT": 1, "BPN": 2, "KDI": 3, "SFF": 4}
PRODUCT_IDS = {FILTER: 1, BELT: 2, OIL: 3}


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 9, 22, hour, minute)


def movement(
    movement_id: int, sku: str, site: str, kind: str, qty: int, **overrides
) -> dict:
    """Build a movement row. By default, ID 1 is created at 09:00 and each later ID adds 20 minutes."""
    return {
        "id": movement_id,
        "product_id": PRODUCT_IDS[sku],
        "location_id": SITE_IDS[site],
        "type": kind,
        "qty": qty,
        "user_id": 1,
        "created_at": at(9) + dt.timedelta(minutes=20 * (movement_id - 1)),
    } | overrides


def change(row: dict, seq: int, op: str = "c", **overrides) -> dict:
    """Build a flattened CDC record. Its publish time defaults to created_at, or 08:00 if unset."""
    metadata = {"__seq": seq, "__op": op, "__deleted": str(op == "d").lower()}
    return row | metadata | {"rowtime": row.get("created_at") or at(8)} | overrides


def envelope(
    lsn: int, op: str | None, table: str = "stock_movements", **row_images
) -> dict:
    source = {"schema": "public", "table": table, "ts_ms": lsn}
    return {"lsn": lsn, "op": op, "source": source, **row_images}


TABLES = {
    "warehouses": [
        {"id": n, "code": code, "name": f"Site {code}"} for code, n in SITE_IDS.items()
    ],
    "locations": [
        {"id": n, "warehouse_id": n, "code": f"{code}-A-01", "name": "Rack"}
        for code, n in SITE_IDS.items()
    ],
    "products": [
        {"id": 1, "sku": FILTER, "name": "Oil filter", "unit": "PCS", "min_stock": 60},
        {"id": 2, "sku": BELT, "name": "Belt", "unit": "PCS", "min_stock": 40},
        {"id": 3, "sku": OIL, "name": "Hydraulic oil", "unit": "DRM", "min_stock": 15},
    ],
    "stock_movements": [
        movement(1, FILTER, "BPN", "in", 100),
        movement(2, FILTER, "BPN", "out", -60),
        movement(3, FILTER, "BPN", "out", -28),
        movement(4, BELT, "JKT", "in", 500),
        movement(5, BELT, "JKT", "out", -120),
        movement(6, OIL, "KDI", "in", 20),
        movement(7, OIL, "KDI", "out", -20),
        movement(8, FILTER, "SFF", "in", 30),
        movement(9, FILTER, "SFF", "adjust", -5),
    ],
}


def export(
    spark: SparkSession, movements: list[dict] | None = None
) -> tuple[DataFrame, MasterTables]:
    """Return a movements DataFrame (the sample ledger by default) and the sample master tables."""
    masters = MasterTables.each(lambda table: inline_table(spark, table, TABLES[table]))
    return (
        inline_table(spark, "stock_movements", movements or TABLES["stock_movements"]),
        masters,
    )
