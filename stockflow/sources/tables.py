"""Read and write source tables, each a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stockflow.schemas import CHANGE_TABLES, TABLE_SCHEMAS
from stockflow.session import glob

# Limits micro-batch size so that a large backlog is processed in checkpointed increments.
BATCH_BYTES_PER_CORE = 1024**3


def read_table(
    spark: SparkSession, source: str, table: str, like: str | None = None
) -> DataFrame:
    """Batch-read a table. If it has no declared schema, `like` names a table with the same one."""
    schema = TABLE_SCHEMAS[like or table]
    df = spark.read.schema(schema).parquet(f"{source}/{table}.parquet")
    return df.selectExpr(*schema.names)


def write_table(df: DataFrame, source: str, table: str) -> None:
    """Write a new table to a source folder. Fails if the table already exists."""
    df.select(TABLE_SCHEMAS[table].names).write.parquet(f"{source}/{table}.parquet")


def read_changes(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the four flattened change tables, keyed by source table name."""
    return {
        table: read_table(spark, source, change_table)
        for table, change_table in CHANGE_TABLES.items()
    }


def file_stream(
    spark: SparkSession,
    schema: StructType,
    max_files: int | None = None,
    whole: bool = False,
) -> DataStreamReader:
    """Create a streaming reader for existing and newly arriving files.

    Each micro-batch reads all available files if `whole` is set, or else up to `max_files`. With
    neither, batches are capped by a byte limit that scales with the cluster's parallelism.
    """
    # By default Spark ignores files over a week older than the newest one, such as backfills.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if whole:
        return reader
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)


def read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    max_files: int | None = None,
    whole: bool = False,
) -> DataFrame:
    """Read a table as a stream. See `file_stream` for the batch size options."""
    path = f"{source}/{table}.parquet"
    if not glob(spark, path):
        raise FileNotFoundError(f"{source} has no table {table}")
    if not glob(spark, f"{path}/*"):
        # The streaming file source accepts a single file only if its path is a glob pattern.
        path = f"{source}/{{{table}.parquet}}"
    schema = TABLE_SCHEMAS[table]
    return (
        file_stream(spark, schema, max_files, whole).parquet(path).select(schema.names)
    )


def inline_table(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from literal rows using a table's schema. Omitted columns are null."""
    schema = TABLE_SCHEMAS[table]
    rows = list(rows)
    if unknown_columns := {name for row in rows for name in row} - set(schema.names):
        raise ValueError(f"{table} has no columns {sorted(unknown_columns)}")
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
