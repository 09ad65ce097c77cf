"""Predicates on ledger movements. Strings are matched exactly and quantity signs are used as stored."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.times import timestamp_literal

MOVEMENT_TYPES = ("in", "out", "adjust")
LARGE_ADJUSTMENT_THRESHOLD = 10

# Document number prefixes.
CUSTOMER_ORDER_PREFIX = "SO-"
PURCHASE_ORDER_PREFIX = "PO-"
TRANSFER_PREFIX = "TR-"


def has_movement_type(*movement_types: str) -> Column:
    """Match movements of any of the given types: receipt, shipment or inventory adjustment."""
    return F.col("type").isin(*movement_types)


def has_document_type(prefix: str) -> Column:
    """Match movements whose document number starts with `prefix`."""
    return F.col("reference_no").startswith(prefix)


def happened_before(cutoff: dt.date) -> Column:
    """Match movements created before `cutoff`. A null `created_at` counts as earlier than any date."""
    return F.col("created_at").isNull() | (
        F.col("created_at") < timestamp_literal(cutoff)
    )


def happened_between(start: dt.date, end: dt.date) -> Column:
    """Match movements created between `start` (inclusive) and `end` (exclusive)."""
    return (F.col("created_at") >= timestamp_literal(start)) & (
        F.col("created_at") < timestamp_literal(end)
    )


def is_large_adjustment(threshold: int = LARGE_ADJUSTMENT_THRESHOLD) -> Column:
    """Match inventory adjustments of at least `threshold` units in either direction."""
    # Unlike abs(), two plain comparisons can be pushed down to the Parquet scan.
    return has_movement_type("adjust") & (
        (F.col("qty") >= threshold) | (F.col("qty") <= -threshold)
    )


def units_out() -> Column:
    """Return a movement's outbound quantity, which is negative if it adds stock."""
    return -F.col("qty").cast("long")


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))
