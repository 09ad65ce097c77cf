"""Replicate the ledger from its CDC stream, applying all updates and deletes."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.cdc.replica import Replica
from stockflow.plans.ledger import RECENT_COLUMNS, recent_movements
from stockflow.sinks.keyed_table import KeyedTable
from stockflow.streaming.job import DEFAULT_TRIGGER, TriggerConfig, StreamJob

_SEARCH_DAYS = (1, 32)


class RecentMovements:
    """Maintains a table at `path` with the latest `count` movements of a ledger replica."""

    def __init__(self, ledger: Replica, path: str, count: int = 20):
        self._ledger = ledger
        self._count = count
        schema = ledger.live(-1).select(RECENT_COLUMNS).schema
        self._listed = KeyedTable(ledger.table.spark, path, schema, ["id"], buckets=1)
        self.tables = [self._listed]

    def update(self, movement_changes: DataFrame, version: int) -> None:
        """Refresh the table for a batch that has already been applied to the ledger."""
        self._listed.replace(
            recent_movements(self._candidates(version), self._count), version
        )

    def read(self) -> DataFrame:
        """Return the stored movements, newest first."""
        return recent_movements(self._listed.read(), self._count)

    def _candidates(self, version: int) -> DataFrame:
        """Return a superset of the latest `count` movements.

        Changed rows only need to be ranked against the previous top N. The ledger is scanned only
        if more rows leave the top N than enter it, starting with short lookback windows.
        """
        previous = self._listed.read(version - 1)
        unchanged = previous.join(self._ledger.changed_ids(version), "id", "left_anti")
        candidates = unchanged.unionByName(
            self._ledger.added(version).select(RECENT_COLUMNS)
        )
        sort_key = F.struct("created_at", "id")
        min_key = F.min(sort_key)
        previous_count, cutoff_str, cutoff_id = previous.agg(
            F.count("*"), min_key["created_at"].cast("string"), min_key["id"]
        ).first()
        cutoff_ts = F.lit(cutoff_str).cast("timestamp_ntz")
        cutoff_key = F.struct(
            cutoff_ts.alias("created_at"), F.lit(cutoff_id).cast("long").alias("id")
        )
        if previous_count < self._count or self._is_enough(
            candidates.filter(sort_key >= cutoff_key)
        ):
            return candidates
        ledger = self._ledger.live(version)
        for days in _SEARCH_DAYS:
            recent = ledger.filter(
                F.col("created_at") >= cutoff_ts - dt.timedelta(days=days)
            )
            if self._is_enough(recent):
                return recent
        return ledger

    def _is_enough(self, df: DataFrame) -> bool:
        return df.limit(self._count).count() == self._count


def run_current_movements(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Replicate the ledger from CDC events so it can be queried outside the source database."""
    job = StreamJob(spark, source, target, progress, pace)
    ledger = Replica(spark, f"{job.target}/ledger", "stock_movements")
    changes = job.read("movement_changes").select(ledger.table.schema.names)
    job.each_batch("ledger", changes, ledger.apply, [ledger.table])
    job.wait()
    return ledger.live().withColumnRenamed("__seq", "seq")


def run_stream_recent(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    count: int = 20,
) -> DataFrame:
    """Maintain the latest `count` movements as a liveness check for the change feed."""
    job = StreamJob(spark, source, target, progress, pace)
    ledger = Replica(spark, f"{job.target}/ledger", "stock_movements", RECENT_COLUMNS)
    changes = job.read("movement_changes").select(ledger.table.schema.names)
    recent_view = RecentMovements(ledger, f"{job.target}/recent", count)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        ledger.apply(batch_df, version)
        recent_view.update(batch_df, version)

    job.each_batch(
        "recent", changes, process_batch, [ledger.table, *recent_view.tables]
    )
    job.wait()
    return recent_view.read()
