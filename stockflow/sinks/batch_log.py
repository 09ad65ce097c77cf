"""An exactly-once, append-only streaming sink backed by a Parquet table partitioned by batch."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockflow.schemas import LONG, struct
from stockflow.session import glob, make_folder, rename
from stockflow.sources.tables import file_stream

BATCH_COLUMN = "batch"


class BatchLog:
    """An append-only table at `path`. `version` is the latest batch ID, or -1 if there is none.

    Each batch is written to a hidden staging folder and committed by renaming it into the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = list(partition_by)
        # Put partition columns last, in case a stream starts before any partition exists.
        data_schema = StructType(
            [field for field in schema if field.name not in partition_by]
        )
        self._stored_schema = struct(
            data_schema, struct(**{BATCH_COLUMN: LONG}), schema
        )
        make_folder(spark, path)
        self.version = self._newest(f"{BATCH_COLUMN}=*")
        self._last_change = self._newest(f"{BATCH_COLUMN}=*/*=*")

    def last_change(self) -> int:
        """Return the ID of the latest non-empty batch in a partitioned log, or -1 if none."""
        return self._last_change

    def append(self, df: DataFrame, version: int) -> None:
        """Write `df` as batch `version`, unless that batch or a later one is already committed."""
        if version > self.version:
            staging_path = f"{self.path}/_attempt-{uuid.uuid4().hex}"
            df.to(struct(self.schema)).write.partitionBy(*self._partition_by).parquet(
                staging_path
            )
            rename(self.spark, staging_path, f"{self.path}/{BATCH_COLUMN}={version}")
            self.version = version
            self._last_change = max(
                self._last_change, self._newest(f"{BATCH_COLUMN}={version}/*=*")
            )

    def read(self) -> DataFrame:
        """Read all rows, with their batch ID in the `batch` column."""
        df = self.spark.read.schema(self._stored_schema).parquet(self.path)
        return df.select(*self.schema.names, BATCH_COLUMN)

    def follow(self, max_files: int | None = None) -> DataFrame:
        """Read the log as a stream. Without `max_files`, whole batches are read in order."""
        reader = file_stream(
            self.spark, self._stored_schema, max_files, whole=not max_files
        )
        return reader.parquet(self.path)

    def _newest(self, pattern: str) -> int:
        paths = glob(self.spark, f"{self.path}/{pattern}")
        return max(
            (int(re.findall(rf"/{BATCH_COLUMN}=(\d+)", path)[-1]) for path in paths),
            default=-1,
        )
