"""Incremental aggregates of an append-only stream, stored in a table instead of executor state."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from stockflow.sinks.keyed_table import KeyedTable
from stockflow.streaming.repeats import POSITION_COLUMN, SeenPositions


class Facts(NamedTuple):
    """A fact table definition: input `rows` with a `__seq` column, a `key` and optional `measures`.

    Each measure's aggregate function, such as sum, must work on both raw rows and partial
    aggregates. Without measures, each row is a separate fact and the key must include `__seq`.
    """

    rows: DataFrame
    key: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]] = {}


class StoredFacts:
    """Persists facts in a `table` with one row per key, using `path` as the path prefix."""

    def __init__(self, spark: SparkSession, path: str, facts: Facts):
        self._key = list(facts.key)
        self._measures = [
            agg_func(name).alias(name) for name, agg_func in facts.measures.items()
        ]
        template_df = facts.rows.drop(POSITION_COLUMN) if self._measures else facts.rows
        self.table = KeyedTable(
            spark, f"{path}_facts", template_df.schema, self._key, buckets=1
        )
        self._seen = SeenPositions(spark, f"{path}_positions")
        self.tables = [self.table, self._seen.table] if self._measures else [self.table]

    def add(self, batch_df: DataFrame, version: int) -> None:
        """Merge a batch into the table, deduplicating by log position and dropping null keys."""
        batch_df = batch_df.dropna(subset=self._key)
        if not self._measures:
            self.table.upsert(batch_df.dropDuplicates(self._key), version)
            return
        with self._seen.first_arrivals(batch_df, version) as deduplicated_df:
            existing_df = self.table.lookup(
                deduplicated_df.select(self._key).distinct(), version - 1
            )
            combined_df = existing_df.unionByName(deduplicated_df.drop(POSITION_COLUMN))
            self.table.upsert(
                combined_df.groupBy(self._key).agg(*self._measures), version
            )
