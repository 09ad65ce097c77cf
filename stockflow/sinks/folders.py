"""Versioned Parquet folders that are committed once Spark writes the `_SUCCESS` marker.

Each attempt writes to its own folder, so failed writes are never visible and never block a retry.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockflow.session import glob, make_folder

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_RANGE_PATTERN = re.compile(r".*/v(\d+)-(\d+)-[0-9a-f]+")


class VersionedFolder(NamedTuple):
    """A committed folder covering versions `first` to `last`, with its partition names."""

    first: int
    last: int
    path: str
    partitions: tuple[str, ...]


def list_committed_folders(
    spark: SparkSession, root: str, pattern: str = "v*"
) -> list[VersionedFolder]:
    """List the committed folders under `root`, oldest first."""
    entries_by_folder = defaultdict(set)
    for entry_path in glob(spark, f"{root}/{pattern}/{{{_SUCCESS_MARKER},*=*}}"):
        path, _, entry = entry_path.rpartition("/")
        entries_by_folder[path].add(entry)
    return sorted(
        VersionedFolder(
            int(match[1]),
            int(match[2]),
            path,
            tuple(sorted(entries - {_SUCCESS_MARKER})),
        )
        for path, entries in entries_by_folder.items()
        if _SUCCESS_MARKER in entries
        and (match := _VERSION_RANGE_PATTERN.fullmatch(path))
    )


def write_folder(
    df: DataFrame,
    root: str,
    first_version: int,
    last_version: int,
    partition_by: Sequence[str] = (),
    **options,
) -> VersionedFolder:
    """Write `df` to a new versioned folder under `root`, passing `options` to the Parquet writer."""
    name = f"v{first_version:08d}-{last_version:08d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.options(**options).partitionBy(*partition_by).parquet(f"{root}/{name}")
    (folder,) = list_committed_folders(df.sparkSession, root, name)
    return folder


def claim_target(spark: SparkSession, target: str, owner: str) -> None:
    """Mark a target as owned by one job type. Raises `ValueError` if another type owns it.

    Job types number their versions differently and would mistake each other's for their own.
    """
    for marker_path in glob(spark, f"{target}/_owner-*"):
        if (existing_owner := marker_path.rpartition("/_owner-")[2]) != owner:
            raise ValueError(
                f"{target} is the target of another kind of job: {existing_owner}"
            )
    make_folder(spark, f"{target}/_owner-{owner}")
