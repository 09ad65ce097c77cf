"""Consume wire-format CDC messages and publish stock levels and alerts to Kafka topics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.cdc.inventory import Inventory
from stockflow.delivery.receivers import courier_for
from stockflow.operators.changelog import get_latest_per_key
from stockflow.records.catalog import ALERT_TOPIC, STOCK_TOPIC, Topic, resolve_topic
from stockflow.records.decoding import decode_records
from stockflow.records.encoding import encode_records
from stockflow.schemas import (
    LONG,
    PAIR_KEY,
    SOURCE_TABLES,
    TEXT,
    TOPIC_PREFIX,
    struct,
    topic_name,
)
from stockflow.session import cached
from stockflow.sinks.kafka import write_topics
from stockflow.sinks.keyed_table import DEFAULT_BUCKETS, VERSION_COLUMN, KeyedTable
from stockflow.sources.kafka import read_topics
from stockflow.sources.tables import read_table
from stockflow.streaming.inventory import follow_alerts, split_by_table
from stockflow.streaming.job import DEFAULT_TRIGGER, TriggerConfig, StreamJob

MESSAGE_ID_COLUMNS = ["topic", "msg_offset"]
QUARANTINE_SCHEMA = struct(topic=TEXT, msg_offset=LONG, reason=TEXT, raw_value=TEXT)


def read_records(
    job: StreamJob, kafka_options: Mapping[str, str] | None, prefix: str
) -> DataFrame:
    """Stream raw messages for the four CDC topics from Kafka, or the job's source if not set."""
    if kafka_options:
        return read_topics(
            job.spark,
            kafka_options,
            [topic_name(name, prefix) for name in SOURCE_TABLES],
        )
    return job.read("topic_records")


def consume_records(
    job: StreamJob,
    records: DataFrame,
    apply_changes: Callable[[Mapping[str, DataFrame], int], None],
    tables: Sequence[KeyedTable],
    registry_path: str | None = None,
    prefix: str = TOPIC_PREFIX,
) -> None:
    """Start decoding raw messages into flattened CDC events that `apply_changes` writes to `tables`.

    Invalid messages go to `<target>/quarantine`. Schemas are reloaded for every batch from
    `registry_path` (the job's source by default), so a new schema version needs no restart.
    """
    quarantine = KeyedTable(
        job.spark,
        f"{job.target}/quarantine",
        QUARANTINE_SCHEMA,
        MESSAGE_ID_COLUMNS,
        buckets=1,
    )
    error_reason = F.when(F.col("status") != "ok", F.col("status")).when(
        F.col("id").isNull(), "no_id"
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        schemas = read_table(job.spark, registry_path or job.source, "schema_registry")
        decoded = decode_records(batch_df, schemas, keep=["rowtime"])
        with cached(
            decoded.withColumns({"__seq": F.col("msg_offset"), "reason": error_reason})
        ) as df:
            is_valid = F.col("reason").isNull()
            quarantine.upsert(
                df.filter(~is_valid).dropDuplicates(MESSAGE_ID_COLUMNS), version
            )
            apply_changes(split_by_table(df.filter(is_valid), prefix), version)

    messages = records.select(*MESSAGE_ID_COLUMNS, "rowtime", "value_b64")
    job.each_batch("records", messages, process_batch, [quarantine, *tables])


def mirror_to_topic(
    job: StreamJob, table: KeyedTable, topic: Topic, kafka_options: Mapping[str, str]
) -> None:
    """Start publishing a table's upserts and tombstones to a topic with at-least-once delivery.

    Each batch publishes only the latest change per key, so parallel tasks cannot reorder them.
    """

    def publish_batch(changes: DataFrame, _: int) -> None:
        write_topics(
            encode_records(
                get_latest_per_key(changes, table.keys, VERSION_COLUMN), topic
            ),
            kafka_options,
        )

    job.each_batch(topic.name, table.follow(), publish_batch)


def run_alerts_from_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    endpoint: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    prefix: str = TOPIC_PREFIX,
    kafka: Mapping[str, str] | None = None,
    registry: str | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Maintain stock levels and alerts from raw wire-format messages, and return the alerts.

    If `kafka` options are set, messages are read from that cluster instead of `source`, and stock
    levels and alerts are published back to it. If `endpoint` is set, alerts are delivered there.
    """
    job = StreamJob(spark, source, target, progress, pace)
    inventory = Inventory(spark, job.target, buckets)
    records = read_records(job, kafka, prefix)
    consume_records(job, records, inventory.apply, inventory.tables, registry, prefix)
    if kafka:
        schemas = read_table(spark, registry or source, "schema_registry")
        for table, topic in (
            (inventory.stock, STOCK_TOPIC),
            (inventory.alerts, ALERT_TOPIC),
        ):
            mirror_to_topic(job, table, resolve_topic(topic, schemas, prefix), kafka)
    if endpoint:
        follow_alerts(job, inventory.alerts, courier_for(endpoint), retry_failed)
    job.wait()
    return inventory.alerts.read().select(*PAIR_KEY, "on_hand", "min_stock", "severity")
