"""Generic column expression helpers that are not tied to any table."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a constant mapping, returning null if it is missing."""
    literals = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*literals), key)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none is true."""
    names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.nullif(names, F.lit(""))
