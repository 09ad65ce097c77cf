"""Tests for Kafka reads and writes, mocking the broker with Parquet files in the connector's schema."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stockflow import cli
from stockflow.records.catalog import (
    ALERT_TOPIC,
    CHANGE_TOPICS,
    STOCK_TOPIC,
    resolve_topic,
)
from stockflow.schemas import topic_name
from stockflow.sources.kafka import from_kafka_rows
from stockflow.sources.tables import inline_table
from tests import plain_avro
from tests.support import JOBS, write_source
from tests.workshop import FILTER, TABLES, movement

KAFKA_ROW_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
MESSAGE_TIMESTAMP = dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.UTC)

SUBJECTS = {
    **{
        f"shop.public.{table}-value": topic.value
        for table, topic in CHANGE_TOPICS.items()
    },
    "shop.inventory.on_hand-key": STOCK_TOPIC.key,
    "shop.inventory.on_hand-value": STOCK_TOPIC.value,
    "shop.alerts.low_stock-key": ALERT_TOPIC.key,
    "shop.alerts.low_stock-value": ALERT_TOPIC.value,
}
SCHEMAS = dict(enumerate(map(plain_avro.declare, SUBJECTS.values())))


@pytest.fixture
def broker(tmp_path, monkeypatch):
    """Redirect the Kafka source to the `inbound` directory and the Kafka sink to `outbound`."""
    reader_format = DataStreamReader.format
    writer_format = DataFrameWriter.format

    def mock_reader_format(reader, format_name):
        assert format_name == "kafka"
        return (
            reader_format(reader, "parquet")
            .schema(KAFKA_ROW_SCHEMA)
            .option("path", f"{tmp_path}/inbound")
        )

    def mock_writer_format(writer, format_name):
        assert format_name == "kafka"
        return writer_format(writer, "parquet").option("path", f"{tmp_path}/outbound")

    monkeypatch.setattr(DataStreamReader, "format", mock_reader_format)
    monkeypatch.setattr(DataFrameWriter, "format", mock_writer_format)
    return tmp_path


def test_consumes_change_topics_and_publishes_alerts(spark, broker):
    registry = [
        {
            "schema_id": n,
            "subject": subject,
            "version_no": 1,
            "schema_json": json.dumps(SCHEMAS[n]),
        }
        for n, subject in enumerate(SUBJECTS)
    ]
    source = write_source(broker / "source", {"schema_registry": registry})
    command = (
        f"alerts_from_records --source {source} --target {broker}/target --prefix shop"
    )
    args = cli.build_parser().parse_args(
        [*command.split(), "--kafka", "kafka.client.id=test"]
    )

    def run_and_collect_alerts(tables: dict) -> set[tuple]:
        messages = []
        for table, rows in tables.items():
            schema_id = list(CHANGE_TOPICS).index(table)
            for row in rows:
                value = bytes([0, 0, 0, 0, schema_id]) + plain_avro.write(
                    SCHEMAS[schema_id], row
                )
                messages.append(
                    (
                        None,
                        value,
                        topic_name(table, "shop"),
                        0,
                        row["id"],
                        MESSAGE_TIMESTAMP,
                    )
                )
        spark.createDataFrame(messages, KAFKA_ROW_SCHEMA).write.parquet(
            f"{broker}/inbound", "append"
        )
        cli.run(spark, args)
        alerts_df = spark.read.parquet(f"{broker}/outbound").filter(
            "topic = 'shop.alerts.low_stock'"
        )
        return {
            (decode_field(m.key, "warehouse_code"), decode_field(m.value, "on_hand"))
            for m in alerts_df.collect()
        }

    def decode_field(message: bytes | None, field_name: str):
        message_b64 = message and base64.b64encode(message).decode()
        return plain_avro.decode_message(message_b64, SCHEMAS)[2].get(field_name)

    initial_alerts = {("BPN", 12), ("KDI", 0), ("SFF", 25)}
    assert run_and_collect_alerts(TABLES) == initial_alerts
    restock = {"stock_movements": [movement(10, FILTER, "BPN", "in", 100)]}
    assert run_and_collect_alerts(restock) == initial_alerts | {("BPN", None)}


def test_capture_rerun_does_not_publish_duplicates(spark, small, broker):
    for _ in range(2):
        options = {"kafka.client.id": "test"}
        records_df = JOBS["capture_to_records"](
            spark, small, f"{broker}/target", kafka=options
        )
    published = spark.read.parquet(f"{broker}/outbound").collect()
    stored = [
        (record.topic, base64.b64decode(record.value_b64))
        for record in records_df.collect()
    ]
    assert sorted((message.topic, message.value) for message in published) == sorted(
        stored
    )


def test_resolve_topic_raises_on_missing_subject(spark):
    with pytest.raises(LookupError, match="low_stock-key"):
        resolve_topic(ALERT_TOPIC, inline_table(spark, "schema_registry", []))


def test_from_kafka_rows_preserves_bytes_and_order_within_partition(spark):
    values = [b"", bytes(range(200)), None]
    positions = [(0, 7), (1, 7), (1, 8)]
    rows = [
        (b"k", value, "t", *position, MESSAGE_TIMESTAMP)
        for value, position in zip(values, positions)
    ]
    records_df = from_kafka_rows(spark.createDataFrame(rows, KAFKA_ROW_SCHEMA)).orderBy(
        "msg_offset"
    )
    assert records_df.dtypes == inline_table(spark, "topic_records", []).dtypes
    assert records_df.select(F.count_distinct("msg_offset")).first()[0] == 3
    assert records_df.first().rowtime == MESSAGE_TIMESTAMP.replace(tzinfo=None)
    expected_b64 = [
        None if value is None else base64.b64encode(value).decode() for value in values
    ]
    assert [record.value_b64 for record in records_df.collect()] == expected_b64
