"""Encode and publish tables and change events as framed Avro keys and values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.frames import frame_record, to_base64
from stockflow.functions.grading import needs_reorder
from stockflow.operators.changelog import TOMBSTONE, is_delete, union_all
from stockflow.plans.stock import classify_stock_severity, on_hand
from stockflow.records.avro import try_encode_record, encode_record
from stockflow.records.catalog import ALERT_TOPIC, CHANGE_TOPICS, STOCK_TOPIC, Topic
from stockflow.schemas import PAIR_KEY
from stockflow.session import new_temp_path
from stockflow.sinks.keyed_table import (
    BUCKET_COLUMN,
    DEFAULT_BUCKETS,
    distribute_by_key,
)
from stockflow.sinks.reports import publish
from stockflow.sources.masters import read_export
from stockflow.sources.tables import read_changes


def encode_records(df: DataFrame, topic: Topic, keep: Sequence[str] = ()) -> DataFrame:
    """Encode rows, returning `topic`, the columns in `keep`, `key_b64` and `value_b64`.

    Rows whose `tombstone` column is true get a null value. Any other row that does not match the
    schema fails the job, because a null value would tell consumers to delete its key.
    """
    is_tombstone = F.col(TOMBSTONE) if TOMBSTONE in df.columns else F.lit(False)
    schema_error = F.raise_error(
        F.lit(f"a row does not fit the schemas of {topic.name}")
    )
    key = frame_record(topic.key_id, F.coalesce(encode_record(topic.key), schema_error))
    value = frame_record(
        topic.value_id, F.coalesce(encode_record(topic.value), schema_error)
    )
    return df.select(
        F.lit(topic.name).alias("topic"),
        *keep,
        to_base64(key).alias("key_b64"),
        F.when(~is_tombstone, to_base64(value)).alias("value_b64"),
    )


def try_encode_records(df: DataFrame, topic: Topic) -> DataFrame:
    """Add `key_b64` and `value_b64` to flattened change events. Each is null on a schema mismatch.

    A delete may contain only its ID, so its required fields default to 0 or an empty string to
    avoid losing the event.
    """
    type_defaults = {"int": 0, "bigint": 0, "string": ""}
    required_fields = {field.name for field in topic.value if field.null_branch is None}
    df = df.withColumns(
        {
            name: F.coalesce(name, F.when(is_delete(), type_defaults[dtype]))
            for name, dtype in df.dtypes
            if name in required_fields and dtype in type_defaults
        }
    )
    schemas_by_column = {
        "key_b64": (topic.key_id, topic.key),
        "value_b64": (topic.value_id, topic.value),
    }
    return df.withColumns(
        {
            name: to_base64(
                frame_record(schema_id, try_encode_record(fields, df.schema))
            )
            for name, (schema_id, fields) in schemas_by_column.items()
        }
    )


def encode_change_records(changes: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate and encode flattened changes. Deletes are regular records, not tombstones."""
    return union_all(
        encode_records(df.drop("rowtime").distinct(), CHANGE_TOPICS[table], ["__seq"])
        for table, df in changes.items()
    ).withColumnRenamed("__seq", "seq")


def encode_alert_records(stock: DataFrame) -> DataFrame:
    """Encode an alert for each low-stock warehouse/SKU pair and a tombstone for all other pairs."""
    alerts = classify_stock_severity(stock).withColumn(TOMBSTONE, ~needs_reorder())
    return encode_records(alerts, ALERT_TOPIC, PAIR_KEY)


def _publish_by_key(records: DataFrame, target: str, num_buckets: int) -> DataFrame:
    published = publish(
        distribute_by_key(records, PAIR_KEY, num_buckets), target, [BUCKET_COLUMN]
    )
    return published.drop("topic", BUCKET_COLUMN)


def run_encode_change_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write flattened change events in the wire format, partitioned by topic."""
    records = encode_change_records(read_changes(spark, source))
    return publish(records, target or new_temp_path(spark, "change_records"), ["topic"])


def run_encode_alert_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write alerts and tombstones in the wire format, partitioned by key bucket."""
    records = encode_alert_records(on_hand(*read_export(spark, source)))
    return _publish_by_key(
        records, target or new_temp_path(spark, "alert_records"), buckets
    )


def run_encode_stock_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the stock table in the wire format, partitioned by key bucket."""
    records = encode_records(
        on_hand(*read_export(spark, source)), STOCK_TOPIC, PAIR_KEY
    )
    return _publish_by_key(
        records, target or new_temp_path(spark, "stock_records"), buckets
    )
