"""Schemas for all inputs. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def struct(*schemas: StructType, **columns: DataType) -> StructType:
    """Merge `schemas` and then `columns` into one schema, deduplicating fields by name."""
    types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Stock and alerts are keyed by warehouse and SKU, which this library calls a pair.
PAIR_KEY = ["warehouse_code", "sku"]
BY_SKU = ["sku", "warehouse_code"]
# The finest grain for balances is one product in one bin. It does not depend on master data.
BIN_KEY = ["product_id", "location_id"]

TIMESTAMPS_SCHEMA = struct(created_at=TIME, updated_at=TIME)

# Business columns of each source table, excluding the ID and audit timestamps.
CONTENT_SCHEMAS = {
    "warehouses": struct(code=TEXT, name=TEXT),
    "locations": struct(warehouse_id=LONG, code=TEXT, name=TEXT),
    "products": struct(sku=TEXT, name=TEXT, unit=TEXT, barcode=TEXT, min_stock=INT),
    "stock_movements": struct(
        product_id=LONG,
        location_id=LONG,
        type=TEXT,
        qty=INT,
        reference_no=TEXT,
        note=TEXT,
        user_id=LONG,
    ),
}
SOURCE_TABLES = tuple(CONTENT_SCHEMAS)
MASTER_TABLES = ("warehouses", "locations", "products")
ROW_SCHEMAS = {
    table: struct(struct(id=LONG), content, TIMESTAMPS_SCHEMA)
    for table, content in CONTENT_SCHEMAS.items()
}

# Union of all source table columns, for multi-table feeds.
MERGED_ROW_SCHEMA = struct(
    struct(id=LONG), *CONTENT_SCHEMAS.values(), TIMESTAMPS_SCHEMA
)

CHANGE_METADATA_SCHEMA = struct(__deleted=TEXT, __op=TEXT, __source_ts_ms=LONG)
CHANGE_TABLES = {
    "warehouses": "warehouse_changes",
    "locations": "location_changes",
    "products": "product_changes",
    "stock_movements": "movement_changes",
}

TABLE_SCHEMAS = {
    **ROW_SCHEMAS,
    **{
        change_table: struct(
            struct(__seq=LONG), ROW_SCHEMAS[table], CHANGE_METADATA_SCHEMA, rowtime=TIME
        )
        for table, change_table in CHANGE_TABLES.items()
    },
    "change_envelopes": struct(
        lsn=LONG,
        op=TEXT,
        source=struct(schema=TEXT, table=TEXT, ts_ms=LONG),
        before=MERGED_ROW_SCHEMA,
        after=MERGED_ROW_SCHEMA,
    ),
    "topic_records": struct(
        msg_offset=LONG, topic=TEXT, rowtime=TIME, key_b64=TEXT, value_b64=TEXT
    ),
    "schema_registry": struct(
        schema_id=LONG, subject=TEXT, version_no=INT, schema_json=TEXT
    ),
    "proposed_movements": struct(
        line_id=LONG,
        plan_id=LONG,
        sku=TEXT,
        warehouse_code=TEXT,
        type=TEXT,
        qty=INT,
        reference_no=TEXT,
    ),
}

TOPIC_PREFIX = "depot"
DATABASE_SCHEMA = "public"


def topic_name(table: str, prefix: str = TOPIC_PREFIX) -> str:
    """Return the CDC topic name for a source table."""
    return f"{prefix}.{DATABASE_SCHEMA}.{table}"
