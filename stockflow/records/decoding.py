"""Decode raw messages into typed rows using the schema ID in each message's frame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.functions.frames import (
    frame_status,
    from_base64,
    extract_payload,
    extract_schema_id,
)
from stockflow.records.avro import decode_record, parse_layout
from stockflow.schemas import MERGED_ROW_SCHEMA, CHANGE_METADATA_SCHEMA, struct
from stockflow.session import new_temp_path
from stockflow.sinks.reports import publish
from stockflow.sources.tables import read_table

DECODED_ROW_SCHEMA = struct(MERGED_ROW_SCHEMA, CHANGE_METADATA_SCHEMA)


def parse_frames(records: DataFrame, column: str = "value_b64") -> DataFrame:
    """Parse a base64 column, adding `message` bytes, frame `status` and, if 'ok', `schema_id`."""
    message = F.col("message")
    return (
        records.withColumn("message", from_base64(F.col(column)))
        .withColumn("status", frame_status(F.col(column), message))
        .withColumn(
            "schema_id", F.when(F.col("status") == "ok", extract_schema_id(message))
        )
    )


def record_layouts(registry: DataFrame) -> DataFrame:
    """Return the layout of each registered schema for the join in `decode_frames`.

    Unlike an in-memory lookup, a join scales to a registry of any size.
    """
    layout = parse_layout(F.col("schema_json"))
    return registry.select(
        "schema_id", layout.alias("layout"), F.lit(True).alias("is_known")
    )


def decode_frames(
    records: DataFrame, column: str, layouts: DataFrame, row_schema: StructType
) -> DataFrame:
    """Decode a base64 column, adding `status`, `schema_id` and, if 'ok', the decoded `row`.

    In addition to framing errors, the status can be 'unknown_schema' or 'bad_payload'.
    """
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("is_known").isNull(), "unknown_schema")
        .when(F.col("row").isNull(), "bad_payload")
        .otherwise("ok")
    )
    return (
        parse_frames(records, column)
        .join(layouts, "schema_id", "left")
        .withColumn(
            "row",
            decode_record(
                extract_payload(F.col("message")), F.col("layout"), row_schema
            ),
        )
        .select(*records.columns, status.alias("status"), "schema_id", "row")
    )


def decode_records(
    records: DataFrame, registry: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each message's status with its decoded fields if 'ok', or `raw_value` otherwise."""
    return decode_frames(
        records, "value_b64", record_layouts(registry), DECODED_ROW_SCHEMA
    ).select(
        "topic",
        "msg_offset",
        *keep,
        "status",
        "schema_id",
        "row.*",
        F.when(F.col("row").isNull(), F.col("value_b64")).alias("raw_value"),
    )


def run_decode_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Decode raw messages into typed rows and quarantine those that cannot be decoded.

    Writes `outcome=decoded` and `outcome=quarantined` in a single pass, each partitioned by topic.
    """
    records = read_table(spark, source, "topic_records").select(
        "topic", "msg_offset", "value_b64"
    )
    decoded = decode_records(
        records.distinct(), read_table(spark, source, "schema_registry")
    )
    outcome = F.when(F.col("status") == "ok", "decoded").otherwise("quarantined")
    target = target or new_temp_path(spark, "decoded_records")
    published = publish(
        decoded.withColumn("outcome", outcome), target, ["outcome", "topic"]
    )
    # Spark reads an empty partition value back as null.
    return published.drop("outcome", "raw_value").fillna({"topic": ""})
