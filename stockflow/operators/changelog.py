"""From changes to tables and back: the state that a change feed leads to, and table differences."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOMBSTONE = "tombstone"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name. Columns that a frame lacks are null."""
    return reduce(
        lambda top, bottom: top.unionByName(bottom, allowMissingColumns=True), frames
    )


def is_delete() -> Column:
    """The flat change removes its row. A missing flag means that the row is live."""
    return F.col("__deleted").eqNullSafe("true")


def is_new_row() -> Column:
    """The flat change is a snapshot row or an insert."""
    return F.col("__op").isin("r", "c")


def latest(
    changes: DataFrame, keys: Sequence[str] = ("id",), order: str = "__seq"
) -> DataFrame:
    """The row with the highest `order` per key, reduced before the shuffle."""
    values = F.struct(*[name for name in changes.columns if name not in keys])
    winners = changes.groupBy(*keys).agg(F.max_by(values, order).alias("_winner"))
    return winners.select(*keys, "_winner.*").select(changes.columns)


def current_state(
    changes: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Read flat changes as a table of `keys` and `columns`: the last change per key wins.

    Deletes are dropped only after the winner is known, so an older change cannot revive a row.
    """
    wanted = list(dict.fromkeys([*keys, *columns]))
    winners = latest(
        changes.select(*wanted, "__seq", is_delete().alias(TOMBSTONE)), keys
    )
    return winners.filter(~F.col(TOMBSTONE)).select(wanted)


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys on which two keyed tables disagree, in the columns that `new` has.

    Each side's other columns come as a struct, `old` or `new`, which is null where that side lacks
    the key. Null values equal each other.
    """
    values = F.struct(*[name for name in new.columns if name not in keys])
    sides = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full_outer"
    )
    return sides.filter(~F.col("old").eqNullSafe(F.col("new")))


def changes_between(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The upserts and tombstones that turn `old` into `new`. Tombstones have null values."""
    removed = F.col("new").isNull().alias(TOMBSTONE)
    return differences(old, new, keys).select(*keys, "new.*", removed)


def reconcile(derived: DataFrame, truth: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that a derived table misses, has in excess, or holds with other values.

    Returns the keys, a `status` of 'missing', 'extra' or 'different', and both sides' values in the
    structs `derived` and `truth`.
    """
    status = (
        F.when(F.col("old").isNull(), "missing")
        .when(F.col("new").isNull(), "extra")
        .otherwise("different")
    )
    return differences(derived, truth, keys).select(
        *keys,
        status.alias("status"),
        F.col("old").alias("derived"),
        F.col("new").alias("truth")
    )
