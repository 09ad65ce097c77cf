"""Shared corpus utilities: table loading, text normalization, word counts and scratch storage."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import Store, default_settings, materialize, scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the `source` directory without enforcing a schema."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in the `text` column, using ASCII whitespace as the delimiter."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def normalize_text(allowed_chars: str) -> Column:
    """Lowercase `text` and replace runs outside the regex class `allowed_chars` with a space."""
    return F.regexp_replace(F.lower(text_or_empty()), f"[^ {allowed_chars}]+", " ")


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal in one JVM call, where `lit` would make one per value."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `order_by` value per key.

    If there are no duplicates, only the keys are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    key_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    if (key_counts.agg(F.max("n_rows")).first()[0] or 0) <= 1:
        return df
    packed = df.select(
        key, F.struct(order_by).alias("rank"), F.struct("*").alias("row")
    )
    return materialize(
        packed.groupBy(key).agg(F.max_by("row", "rank").alias("row")).select("row.*")
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap. The setting is not restored afterwards because
    DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a `scratch` store, with shuffle files cleaned up as soon as each step finishes.

    An operator's peak disk usage is then that of its largest step, not the sum of all steps.
    """
    eager_cleanup = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_settings(spark, eager_cleanup), scratch(spark) as store:
        yield store
