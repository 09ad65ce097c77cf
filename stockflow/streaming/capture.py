"""Publish one CDC topic per table, flattened or wire-encoded: its snapshot, then its change log."""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.cdc.envelopes import (
    FEED,
    SNAPSHOT_SEQ,
    change_feed,
    envelope_fault,
    initial_snapshot,
    route_tables,
    unwrap_envelope,
)
from stockflow.cdc.snapshot import Handover, read_handover
from stockflow.functions.times import from_epoch_millis, timestamp_literal
from stockflow.operators.changelog import union_all
from stockflow.operators.numbering import add_sequential_ids
from stockflow.periods import EXPORT_TIME
from stockflow.records.catalog import get_registered_topic
from stockflow.records.encoding import try_encode_records
from stockflow.schemas import (
    LONG,
    SOURCE_TABLES,
    TABLE_SCHEMAS,
    TEXT,
    TOPIC_PREFIX,
    struct,
    topic_name,
)
from stockflow.session import scratch
from stockflow.sinks.batch_log import BatchLog
from stockflow.sinks.kafka import write_topics
from stockflow.sources.tables import read_stream, read_table
from stockflow.streaming.job import DEFAULT_TRIGGER, TriggerConfig, StreamJob
from stockflow.streaming.repeats import SeenPositions

_CAPTURED_SCHEMA = struct(FEED, fault=TEXT, envelope=TEXT)
_RECORD_SCHEMA = struct(TABLE_SCHEMAS["topic_records"], lsn=LONG, id=LONG)
_MIN_LOG_POSITION = -(2**63)
# The start of the year 10000, in epoch milliseconds.
_TIMESTAMP_LIMIT_MS = 253_402_300_800_000


def dead_letter_topic(prefix: str) -> str:
    """Return the name of the dead letter topic for envelopes that yield no change event."""
    return f"{prefix}.dead_letters"


def flatten_change_log(
    envelopes: DataFrame, tables: Sequence[str], prefix: str
) -> DataFrame:
    """Flatten CDC envelopes into change events, each with its topic and `lsn`.

    Invalid envelopes are routed to the dead letter topic with their `fault` and full JSON payload.
    """
    is_invalid = envelope_fault().isNotNull()
    topic = F.when(is_invalid, dead_letter_topic(prefix)).otherwise(F.col("topic"))
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    envelope_json = F.to_json(F.struct(*envelopes.columns), json_options)
    return unwrap_envelope(
        route_tables(envelopes, tables, prefix).withColumn("topic", topic),
        tables,
        F.col("lsn"),
        envelope_fault().alias("fault"),
        F.when(is_invalid, envelope_json).alias("envelope"),
    )


def _start_capture(
    job: StreamJob,
    handover: Handover,
    tables: Sequence[str],
    prefix: str,
    publish: Callable[[DataFrame, int], None],
    outputs: Sequence[BatchLog],
) -> None:
    """Start passing micro-batches of changes to `publish`, deduplicated by log position.

    The first batch also includes the full snapshot. A restart never takes a new snapshot, even if
    the export has since been replaced.
    """
    envelopes = job.read("change_envelopes")
    if handover.position is not None:
        envelopes = envelopes.filter(F.col("lsn") > handover.position)
    seen_positions = SeenPositions(job.spark, f"{job.target}/log_positions")

    def read_snapshot(table: str) -> DataFrame:
        df = read_table(job.spark, handover.export, table)
        return initial_snapshot(df, table, handover.taken_at, prefix)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        snapshots = map(read_snapshot, sorted(set(tables))) if version == 0 else ()
        with seen_positions.first_arrivals(batch_df, version) as deduplicated_df:
            publish(change_feed(snapshots, deduplicated_df), version)

    # The export adds no rows here, but its files trigger the first batch even if the log is empty.
    bootstrap_df = read_stream(
        job.spark, handover.export, tables[0], whole=True
    ).select("id")
    stream = union_all(
        [
            flatten_change_log(envelopes, tables, prefix),
            bootstrap_df.filter(F.lit(False)),
        ]
    )
    job.each_batch("capture", stream, process_batch, [seen_positions.table, *outputs])


def open_flat_topics(spark: SparkSession, target: str) -> BatchLog:
    """Open the log of flattened topics that a capture job publishes under `target`."""
    return BatchLog(spark, f"{target}/topics", _CAPTURED_SCHEMA, ["topic"])


def capture_changes(
    job: StreamJob,
    handover: Handover,
    tables: Sequence[str] = SOURCE_TABLES,
    prefix: str = TOPIC_PREFIX,
) -> None:
    """Start publishing a snapshot, followed by the job's change log, to `<target>/topics`."""
    topics = open_flat_topics(job.spark, job.target)
    _start_capture(job, handover, tables, prefix, topics.append, [topics])


def read_flat_topics_stream(
    spark: SparkSession, target: str, max_files: int | None = None
) -> DataFrame:
    """Read the flattened topics under `target` as a single stream.

    Snapshot rows get the minimum log position, so they sort first even if positions are negative.
    """
    is_snapshot = (F.col("__op") == "r") & (F.col("__seq") == SNAPSHOT_SEQ)
    position = F.when(is_snapshot, _MIN_LOG_POSITION).otherwise(F.col("__seq"))
    return (
        open_flat_topics(spark, target).follow(max_files).withColumn("__seq", position)
    )


def capture_to_records(
    job: StreamJob,
    handover: Handover,
    registry: str,
    tables: Sequence[str] = SOURCE_TABLES,
    prefix: str = TOPIC_PREFIX,
) -> BatchLog:
    """Start publishing the snapshot and change log as wire-encoded messages.

    Messages use the latest schemas in the `registry` folder. The target becomes a source folder
    containing the `topic_records` and `schema_registry` tables. A message's offset is its log
    position; snapshot rows are numbered sequentially from the minimum position. Its timestamp is
    the commit time if valid, or else the snapshot time. Rows that yield no message are quarantined
    in `<target>/set_aside` with their `fault`.
    """
    spark = job.spark
    records = BatchLog(
        spark, f"{job.target}/topic_records.parquet", _RECORD_SCHEMA, ["topic"]
    )
    quarantine = BatchLog(spark, f"{job.target}/set_aside", _CAPTURED_SCHEMA)
    schemas = BatchLog(
        spark, f"{job.target}/schema_registry.parquet", TABLE_SCHEMAS["schema_registry"]
    )
    source_ts_ms = F.col("__source_ts_ms")
    commit_time = F.when(
        source_ts_ms.between(0, _TIMESTAMP_LIMIT_MS), from_epoch_millis(source_ts_ms)
    )

    def encode_topic(feed: DataFrame, registry_df: DataFrame, topic: str) -> DataFrame:
        topic_df = feed.filter(F.col("topic") == topic)
        try:
            encoded_df = try_encode_records(
                topic_df, get_registered_topic(topic, registry_df)
            )
        except (LookupError, ValueError):
            return topic_df.withColumn("fault", F.lit("no_schema"))
        is_unencodable = F.col("key_b64").isNull() | F.col("value_b64").isNull()
        return encoded_df.withColumn("fault", F.when(is_unencodable, "unencodable"))

    def publish(feed: DataFrame, version: int) -> None:
        registry_df = read_table(spark, registry, "schema_registry")
        if not (
            new_schemas := registry_df.join(schemas.read(), "schema_id", "left_anti")
        ).isEmpty():
            schemas.append(new_schemas, schemas.version + 1)
        topic_dfs = [
            encode_topic(feed, registry_df, topic_name(table, prefix))
            for table in set(tables)
        ]
        with scratch(spark) as materialize:
            df = union_all([*topic_dfs, feed.dropna(subset="fault")])
            df = materialize(df.to(struct(_CAPTURED_SCHEMA, _RECORD_SCHEMA)))
            quarantine.append(df.dropna(subset="fault"), version)
            messages = df.filter(F.col("fault").isNull())
            change_messages = messages.dropna(subset="lsn").withColumn(
                "msg_offset", F.col("lsn")
            )
            snapshot_messages, _ = add_sequential_ids(
                messages.filter(F.col("lsn").isNull()).withColumn(
                    "row", F.struct("topic", "id")
                ),
                "row",
                "msg_offset",
                start=_MIN_LOG_POSITION,
            )
            rowtime = F.coalesce(commit_time, timestamp_literal(handover.taken_at))
            records.append(
                union_all([change_messages, snapshot_messages]).withColumn(
                    "rowtime", rowtime
                ),
                version,
            )

    _start_capture(job, handover, tables, prefix, publish, [records, quarantine])
    return records


def load_initial_snapshot(
    job: StreamJob, exported_at: dt.datetime, snapshot: str | None
) -> Handover:
    """Load the database snapshot at `snapshot`, or use the source's export and its entire log."""
    if snapshot:
        return read_handover(job.spark, snapshot)
    return Handover(job.source, None, exported_at)


def run_capture_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
    tables: Sequence[str] = SOURCE_TABLES,
    prefix: str = TOPIC_PREFIX,
    exported_at: dt.datetime = EXPORT_TIME,
    snapshot: str | None = None,
) -> DataFrame:
    """Publish the export and the change log as flattened topics, one folder per table.

    To start from a live database snapshot instead of the export, set `snapshot` to its output path.
    """
    job = StreamJob(spark, source, target, progress, trigger)
    capture_changes(
        job, load_initial_snapshot(job, exported_at, snapshot), tables, prefix
    )
    job.wait()
    published_df = open_flat_topics(spark, job.target).read().select(FEED.names)
    return published_df.filter(F.col("topic") != dead_letter_topic(prefix))


def run_capture_to_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
    tables: Sequence[str] = SOURCE_TABLES,
    prefix: str = TOPIC_PREFIX,
    registry: str | None = None,
    exported_at: dt.datetime = EXPORT_TIME,
    snapshot: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the export and the change log as wire-encoded topics for the raw-message jobs.

    If `kafka_options` is given, messages are also sent to Kafka with at-least-once delivery. The
    broker assigns offsets in arrival order, so this requires change log batches to arrive in order.
    """

    def send_to_kafka(messages: DataFrame, _: int) -> None:
        write_topics(
            messages.repartition("topic", "id").sortWithinPartitions("msg_offset"),
            kafka_options,
        )

    job = StreamJob(spark, source, target, progress, trigger)
    handover = load_initial_snapshot(job, exported_at, snapshot)
    records = capture_to_records(job, handover, registry or source, tables, prefix)
    if kafka_options:
        job.each_batch("kafka", records.follow(), send_to_kafka)
    job.wait()
    return records.read().select(
        "topic", "lsn", "id", "msg_offset", "key_b64", "value_b64"
    )
