"""Kafka sink for encoded records. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topics(records: DataFrame, options: Mapping[str, str]) -> None:
    """Send each record to its `topic`. A null value is sent as a tombstone.

    `options`, such as `kafka.bootstrap.servers`, are passed to Spark's Kafka sink.
    """
    messages = records.select(
        "topic",
        F.unbase64("key_b64").alias("key"),
        F.unbase64("value_b64").alias("value"),
    )
    messages.write.format("kafka").options(**options).mode("append").save()
