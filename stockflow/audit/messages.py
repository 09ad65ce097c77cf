"""Audit message framing, schema registry coverage, message keys and Avro round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import concat_matching_names
from stockflow.functions.frames import (
    HEADER_BYTES,
    extract_magic_byte,
    extract_schema_id,
)
from stockflow.operators.changelog import union_all
from stockflow.records.avro import decode_record, encode_record, is_unencodable
from stockflow.records.catalog import DOCUMENTED_FIELDS
from stockflow.records.decoding import decode_frames, parse_frames, record_layouts
from stockflow.records.fields import Field
from stockflow.schemas import LONG, SOURCE_TABLES, struct, topic_name
from stockflow.sources.tables import read_table


def audit_frames(records: DataFrame) -> DataFrame:
    """Return the status, size and header of each distinct message. No schema is required."""
    message = F.col("message")
    size = F.octet_length(message)
    has_header = size >= HEADER_BYTES
    return (
        parse_frames(records)
        .select(
            "topic",
            "msg_offset",
            "status",
            size.alias("total_bytes"),
            F.when(has_header, extract_magic_byte(message)).alias("magic"),
            F.when(has_header, extract_schema_id(message)).alias("schema_id"),
            F.when(has_header, size - HEADER_BYTES).alias("payload_bytes"),
        )
        .distinct()
    )


def audit_schema_coverage(
    records: DataFrame, registry: DataFrame, expected_topics: Sequence[str]
) -> DataFrame:
    """Count messages per topic and schema id, and check that the id and subject are registered.

    A null schema id indicates malformed frames, or an expected topic with no messages.
    """
    message_counts = (
        parse_frames(records)
        .groupBy("topic", "schema_id")
        .agg(F.count_distinct("msg_offset").alias("messages"))
    )
    topics = records.sparkSession.tvf.explode(F.lit(list(expected_topics))).toDF(
        "topic"
    )
    is_value_subject = F.col("subject") == F.concat("topic", F.lit("-value"))
    subject_statuses = topics.join(
        registry.select("subject").distinct(), is_value_subject, "left"
    ).select(
        "topic",
        F.when(F.col("subject").isNull(), "MISS")
        .otherwise("OK")
        .alias("subject_status"),
    )
    return (
        message_counts.join(subject_statuses, "topic", "full_outer")
        .join(registry, "schema_id", "left")
        .select(
            "topic",
            "schema_id",
            F.coalesce("messages", F.lit(0)).alias("messages"),
            F.col("subject").isNotNull().alias("id_found"),
            F.col("subject").alias("registered_subject"),
            "subject_status",
        )
    )


def audit_message_keys(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Validate message keys and count distinct messages per topic and finding.

    Brokers order and compact by key, so a wrong key reorders or erases another row's changes.
    `finding` is the key's decoding error, 'other_id' if the value has a different id, 'unchecked'
    if no id can be read from the value, or 'ok' otherwise.
    """
    layouts = record_layouts(registry)
    decoded = records
    for part in ("key", "value"):
        decoded = (
            decode_frames(decoded, f"{part}_b64", layouts, struct(id=LONG))
            .withColumnsRenamed({"status": f"{part}_status", "row": part})
            .drop("schema_id")
        )
    finding = (
        F.when(F.col("key_status") != "ok", F.col("key_status"))
        .when(F.col("value.id").isNull(), "unchecked")
        .when(~F.col("key.id").eqNullSafe(F.col("value.id")), "other_id")
        .otherwise("ok")
    )
    return decoded.groupBy("topic", finding.alias("finding")).agg(
        F.count_distinct("msg_offset").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
    )


def audit_round_trip(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Encode and decode each row, reporting 'ok', 'error' or 'changed' and any offending fields."""
    round_tripped = df.withColumn("payload", encode_record(fields)).withColumn(
        "decoded", decode_record(F.col("payload"), fields, df.schema)
    )
    unencodable_fields = concat_matching_names(
        {field.name: is_unencodable(field) for field in fields}
    )
    changed_fields = concat_matching_names(
        {f.name: ~F.col(f.name).eqNullSafe(F.col("decoded")[f.name]) for f in fields}
    )
    has_error = F.col("decoded").isNull()
    status = (
        F.when(has_error, "error")
        .when(F.col("fields").isNotNull(), "changed")
        .otherwise("ok")
    )
    return round_tripped.withColumn(
        "fields", F.when(has_error, unencodable_fields).otherwise(changed_fields)
    ).select(
        "id",
        status.alias("status"),
        "fields",
        F.octet_length("payload").alias("payload_bytes"),
    )


def run_audit_frames(spark: SparkSession, source: str) -> DataFrame:
    """Inspect the header of each raw message, as a first check when decoding fails."""
    return audit_frames(read_table(spark, source, "topic_records"))


def run_audit_schema_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compare the topics with the schema registry to find undecodable messages."""
    return audit_schema_coverage(
        read_table(spark, source, "topic_records"),
        read_table(spark, source, "schema_registry"),
        [topic_name(table) for table in SOURCE_TABLES],
    )


def run_audit_message_keys(spark: SparkSession, source: str) -> DataFrame:
    """Check that every message's key decodes and matches the id in its value."""
    registry = read_table(spark, source, "schema_registry")
    return audit_message_keys(read_table(spark, source, "topic_records"), registry)


def run_audit_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Find source rows that their documented Avro schemas would reject or alter."""
    return union_all(
        audit_round_trip(read_table(spark, source, table), fields).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, fields in DOCUMENTED_FIELDS.items()
    )
