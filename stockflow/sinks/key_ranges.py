"""Convert lookup keys into range predicates that let Parquet scans skip pages."""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

MAX_RANGES = 64
_CELL_BITS = (8, 16, 24)


class KeyRanges(NamedTuple):
    """Per-bucket predicates that match all lookup keys. If `are_exact`, no other keys match."""

    conditions: dict[int | None, Column]
    are_exact: bool


def compute_key_ranges(lookup_keys: DataFrame, bucket: Column) -> KeyRanges:
    """Cover `lookup_keys` with at most `MAX_RANGES` ranges, falling back to one per bucket.

    Small key sets get one range per key. Larger sets are grouped by their leading column at
    increasingly coarse granularity, so that a lookup of consecutive new IDs and a few old ones
    does not select every ID in between.
    """
    leading_field = lookup_keys.schema[0]
    groupings = [
        lookup_keys.columns,
        *([[leading_field.name]] if lookup_keys.columns[1:] else []),
    ]
    if isinstance(leading_field.dataType, IntegralType):
        groupings += [[F.shiftright(leading_field.name, bits)] for bits in _CELL_BITS]
    key_columns = lookup_keys.columns
    bound_exprs = [
        f"hex(CAST({agg_func}({name}) AS STRING))"
        for name in key_columns
        for agg_func in ("min", "max")
    ]
    for grouping in [*groupings, []]:
        grouped = lookup_keys.dropna().groupBy(bucket.alias("_bucket"), *grouping)
        ranges = grouped.agg(F.expr(f"array({', '.join(bound_exprs)})"))
        range_rows = (ranges.limit(MAX_RANGES + 1) if grouping else ranges).collect()
        if len(range_rows) <= MAX_RANGES:
            break
    predicates_by_bucket = defaultdict(list)
    key_dtypes = lookup_keys.dtypes
    for bucket_id, *_, bounds in range_rows:
        predicates_by_bucket[bucket_id].append(
            " AND ".join(map(_range_predicate, key_dtypes, bounds[::2], bounds[1::2]))
        )
    conditions = {
        bucket_id: F.expr(" OR ".join(predicates))
        for bucket_id, predicates in predicates_by_bucket.items()
    }
    return KeyRanges(conditions, are_exact=grouping is groupings[0])


def _range_predicate(column: tuple[str, str], low: str, high: str) -> str:
    """Build a SQL range predicate for a column. Bounds are hex-encoded, so they need no escaping."""
    name, dtype = column
    low_sql, high_sql = (
        f"CAST(CAST(X'{bound}' AS STRING) AS {dtype})" for bound in (low, high)
    )
    return (
        f"{name} = {low_sql}"
        if low == high
        else f"{name} >= {low_sql} AND {name} <= {high_sql}"
    )
