"""Avro schemas for the topics this library writes and for the documented table contracts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.functions.movements import MOVEMENT_TYPES
from stockflow.plans.stock import ALERT_SCHEMA, STOCK_SCHEMA
from stockflow.records.fields import MILLIS, Field, fields_from_schema, parse_schema
from stockflow.rules import OPTIONAL_COLUMNS
from stockflow.schemas import (
    CHANGE_METADATA_SCHEMA,
    PAIR_KEY,
    ROW_SCHEMAS,
    TOPIC_PREFIX,
    struct,
    topic_name,
)


class Topic(NamedTuple):
    """A topic with its key and value fields and their schema registry IDs."""

    name: str
    key_id: int
    key: list[Field]
    value_id: int
    value: list[Field]


def _change_topic(table: str, key_id: int, value_id: int) -> Topic:
    value_fields = fields_from_schema(
        struct(ROW_SCHEMAS[table], CHANGE_METADATA_SCHEMA),
        [*OPTIONAL_COLUMNS, *CHANGE_METADATA_SCHEMA.names],
    )
    return Topic(
        topic_name(table), key_id, [Field("id", "long")], value_id, value_fields
    )


def _pair_topic(name: str, row_schema: StructType, key_id: int, value_id: int) -> Topic:
    value_fields = fields_from_schema(
        row_schema, ["last_movement_at", "detected_at"], MILLIS
    )
    return Topic(
        f"{TOPIC_PREFIX}.{name}",
        key_id,
        value_fields[: len(PAIR_KEY)],
        value_id,
        value_fields,
    )


CHANGE_TOPICS = {
    "warehouses": _change_topic("warehouses", 7001, 7011),
    "locations": _change_topic("locations", 7002, 7012),
    "products": _change_topic("products", 7003, 7013),
    "stock_movements": _change_topic("stock_movements", 7004, 7014),
}
STOCK_TOPIC = _pair_topic("inventory.on_hand", STOCK_SCHEMA, 7021, 7022)
ALERT_TOPIC = _pair_topic("alerts.low_stock", ALERT_SCHEMA, 7023, 7024)

# The documented contracts are stricter than the wire schemas: movements require a known type and a
# timestamp, and master data timestamps have only millisecond precision.
DOCUMENTED_FIELDS = {
    "stock_movements": [
        (
            field._replace(kind="enum", symbols=MOVEMENT_TYPES)
            if field.name == "type"
            else field
        )
        for field in fields_from_schema(
            ROW_SCHEMAS["stock_movements"], set(OPTIONAL_COLUMNS) - {"created_at"}
        )
    ],
    "products": fields_from_schema(ROW_SCHEMAS["products"], OPTIONAL_COLUMNS, MILLIS),
    "locations": fields_from_schema(ROW_SCHEMAS["locations"], OPTIONAL_COLUMNS, MILLIS),
}


def get_registered_topic(name: str, registry: DataFrame) -> Topic:
    """Return a topic with its latest key and value schemas and their IDs from the registry.

    Raises `LookupError` if a schema is missing, and `ValueError` if it is not a record.
    """

    def get_latest_schema(*subjects: str) -> tuple[int, list[Field]]:
        entries = registry.filter(F.col("subject").isin(*subjects))
        entry = entries.orderBy(F.desc("version_no"), F.desc("schema_id")).first()
        if entry is None:
            raise LookupError(f"the registry has no subject {subjects[0]}")
        return entry.schema_id, parse_schema(entry.schema_json)

    return Topic(
        name,
        *get_latest_schema(f"{name}-key"),
        *get_latest_schema(f"{name}-value", f"{name}.Value"),
    )


def resolve_topic(
    topic: Topic, registry: DataFrame, prefix: str = TOPIC_PREFIX
) -> Topic:
    """Look up a built-in topic in the registry, using `prefix` as its topic prefix."""
    return get_registered_topic(
        prefix + topic.name.removeprefix(TOPIC_PREFIX), registry
    )
