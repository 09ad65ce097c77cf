"""Read raw messages from Kafka. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.frames import to_base64
from stockflow.functions.times import from_epoch_micros

# Kafka offsets are per partition. `offset * MAX_PARTITIONS + partition` is unique within a topic.
MAX_PARTITIONS = 65_536

BATCH_MESSAGES_PER_CORE = 2_000_000


def read_topics(
    spark: SparkSession, options: Mapping[str, str], topics: Sequence[str]
) -> DataFrame:
    """Stream topics from the earliest offsets, using the `topic_records` schema.

    `options` are passed to Spark's Kafka source, e.g. `kafka.bootstrap.servers`.
    """
    defaults = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_MESSAGES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        # Allow more than one decoding task per Kafka partition.
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    reader = spark.readStream.format("kafka").options(**{**defaults, **options})
    return from_kafka_rows(reader.option("subscribe", ",".join(topics)).load())


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the `topic_records` schema.

    `msg_offset` is unique within a topic. Because a key always maps to the same partition, it also
    orders the changes for each key.
    """
    return df.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("msg_offset"),
        "topic",
        from_epoch_micros(F.unix_micros("timestamp")).alias("rowtime"),
        to_base64(F.col("key")).alias("key_b64"),
        to_base64(F.col("value")).alias("value_b64"),
    )
