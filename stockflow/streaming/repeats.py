"""Deduplicate an at-least-once feed, regardless of how late the duplicates arrive."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from stockflow.operators.changelog import is_new_row
from stockflow.schemas import LONG, struct
from stockflow.session import cached
from stockflow.sinks.keyed_table import KeyedTable

POSITION_COLUMN = "__seq"


class SeenPositions:
    """Tracks a stream's processed log positions in a table sorted by position.

    Each batch reads only the ranges containing its own positions, and executors hold no state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, struct(**{POSITION_COLUMN: LONG}), [POSITION_COLUMN], buckets=1
        )

    @contextmanager
    def first_arrivals(self, batch_df: DataFrame, version: int) -> Iterator[DataFrame]:
        """Yield one row per log position not seen in an earlier version. Safe to replay.

        Duplicates are reduced before the shuffle, so a heavily redelivered record causes no skew.
        """
        with cached(batch_df.dropDuplicates([POSITION_COLUMN])) as deduplicated:
            seen_positions = self.table.lookup(
                deduplicated.select(POSITION_COLUMN), version - 1
            )
            new_records = deduplicated.join(
                seen_positions, POSITION_COLUMN, "left_anti"
            )
            self.table.upsert(new_records, version)
            yield new_records


def new_movements(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `__seq` and `columns` from snapshot and insert events, giving an append-only view."""
    return changes.filter(is_new_row()).select(POSITION_COLUMN, *columns)
