"""A table with one current row per key, stored as a Parquet changelog of upserts and tombstones.

    <path>/changes/v<n>-<n>-<attempt>/bucket_of_6=<b>/   changes written by version n
    <path>/merged/v<m>-<n>-<attempt>/bucket_of_6=<b>/    compacted changes of versions m to n

Writing an existing version is a no-op, so replaying a micro-batch is idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from stockflow.operators.changelog import (
    TOMBSTONE,
    changes_between,
    get_latest_per_key,
    union_all,
)
from stockflow.schemas import LONG, struct
from stockflow.session import count_files, folder_bytes
from stockflow.sinks.folders import (
    VersionedFolder,
    list_committed_folders,
    write_folder,
)
from stockflow.sinks.key_ranges import compute_key_ranges

DEFAULT_BUCKETS = 6
VERSION_COLUMN = "version"
BUCKET_COLUMN = "bucket"

# Tiered compaction: merge every 8 versions, then every 64, and so on. Reads open few folders, and
# each row is rewritten only a logarithmic number of times.
MERGE_WIDTH = 8
# A version's files can have overlapping key ranges, whereas compaction sorts across files. A
# version with more than this many files per bucket is therefore compacted on its own.
FILE_COUNT_THRESHOLD = 16

# Parquet skips pages using their statistics, so a key lookup reads about this many rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 128}


def bucket_for_key(keys: Sequence[Column | str], buckets: int) -> Column:
    """Return the zero-based hash bucket ID for a key."""
    return (
        F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        if buckets > 1
        else F.lit(0)
    )


def distribute_by_key(
    df: DataFrame, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add a `bucket` column. Partitioning a write by it does not limit the number of tasks."""
    return df.withColumn(BUCKET_COLUMN, bucket_for_key(keys, buckets))


def _is_merged(folder: VersionedFolder) -> bool:
    return folder.path.split("/")[-2] == "merged"


class KeyedTable:
    """A handle to a keyed table, used by its single writer or by a reader.

    A handle sees the versions committed before it was opened, plus its own writes. Key columns are
    never null and come first. Rows are assigned to one of `buckets` buckets by hashing `bucket_by`,
    which defaults to all key columns. Partition names record the bucket count used at write time,
    so a handle with a different bucket count still finds every key.

    Rows are sorted by their key columns, in `order_by` order if given. `start_merge` schedules
    compactions; it runs them synchronously unless overridden.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
        bucket_by: Sequence[Column | str] = (),
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = struct(StructType([schema[key] for key in keys]), schema)
        self._log_schema = struct(
            self.schema, **{TOMBSTONE: BooleanType(), VERSION_COLUMN: LONG}
        )
        self._bucket = bucket_for_key(bucket_by or keys, buckets)
        self._order = list(order_by or keys)
        self.start_merge: Callable[[Callable[[], object]], object] = (
            lambda merge: merge()
        )
        self._bucket_name = f"{BUCKET_COLUMN}_of_{buckets}"
        self._folders = list_committed_folders(spark, f"{path}/{{changes,merged}}")

    @property
    def version(self) -> int:
        """The latest version, or -1 if none has been written."""
        return max((folder.last for folder in self._folders), default=-1)

    def start(self, df: DataFrame) -> None:
        """Write `df` as version 0 unless it already exists. `df` must be range-partitioned by key.

        The files then have disjoint key ranges and need no compaction, regardless of size.
        """
        if self.version < 0:
            entries = df.withColumns(
                {TOMBSTONE: F.lit(False), VERSION_COLUMN: F.lit(0)}
            )
            self._write(entries, "changes", 0, 0)

    def upsert(self, changes: DataFrame, version: int | None = None) -> int:
        """Write `changes`, at most one per key, as `version` (by default, the next version).

        Rows whose optional `tombstone` column is true delete their key. Returns the version.
        """
        version = self.version + 1 if version is None else version
        if version > self.version + 1:
            raise ValueError(
                f"{self.path} is at version {self.version}, too old for {version}"
            )
        if version > self.version:
            tombstone = (
                F.col(TOMBSTONE) if TOMBSTONE in changes.columns else F.lit(False)
            )
            entries = changes.withColumns(
                {TOMBSTONE: tombstone, VERSION_COLUMN: F.lit(version)}
            )
            folder = self._write(entries, "changes", version, version)
            if count_files(self.spark, folder.path) - 1 > FILE_COUNT_THRESHOLD * len(
                folder.partitions
            ):
                written_df = self._scan([folder])
                self.start_merge(
                    partial(self._write, written_df, "merged", version, version)
                )
        if (self.version + 1) % MERGE_WIDTH == 0:
            self.start_merge(partial(self._merge, self.version))
        return version

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        within: DataFrame | Column | None = None,
    ) -> int:
        """Replace the table contents with `df`, writing only the differences.

        `within` limits the replacement to existing rows that match a DataFrame of keys (see
        `lookup`) or a predicate. Returns the version.
        """
        version = self.version + 1 if version is None else version
        if isinstance(within, DataFrame):
            existing_df = self.lookup(within, version - 1)
        else:
            existing_df = self.read(version - 1).filter(
                F.lit(True) if within is None else within
            )
        return self.upsert(changes_between(existing_df, df, self.keys), version)

    @contextmanager
    def without_merges(self) -> Iterator[None]:
        """Suspend compaction. The next compaction that spans the skipped versions includes them."""
        original_start_merge, self.start_merge = self.start_merge, lambda merge: None
        try:
            yield
        finally:
            self.start_merge = original_start_merge

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted rows as of `version` (by default, the latest)."""
        return self.live_entries(version).select(self.schema.names)

    def live_entries(self, version: int | None = None) -> DataFrame:
        """Like `read`, but return changelog entries, including the version that wrote each row."""
        return self._net(self._cover(version)).filter(~F.col(TOMBSTONE))

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the non-deleted rows matching `keys_df` as of `version` (by default, the latest).

        `keys_df` holds some or all key columns and is evaluated multiple times if it is large.
        Pages that cannot match are skipped. With all key columns, buckets are pruned as well.
        """
        folders = [folder for folder in self._cover(version) if folder.partitions]
        if not folders:
            return self.read(-1)
        # Cast to the table's key types, because the hash depends on the data type.
        keys_df = keys_df.to(
            StructType([self.schema[name] for name in keys_df.columns])
        )
        has_full_key = set(keys_df.columns) == set(self.keys)
        bucket = self._bucket if has_full_key else F.lit(None).cast("int")
        ranges = compute_key_ranges(keys_df, bucket)
        if not ranges.conditions:
            return self.read(-1)
        entries = union_all(
            self._scan(folders, bucket_id).filter(
                condition & bucket.eqNullSafe(bucket_id)
            )
            for bucket_id, condition in ranges.conditions.items()
        )
        if not ranges.are_exact:
            entries = entries.join(keys_df, keys_df.columns, "left_semi")
        return self._live(
            get_latest_per_key(entries, self.keys, VERSION_COLUMN)
            if folders[1:]
            else entries
        )

    def stored_bytes(self, version: int | None = None) -> int:
        """Return the table's total file size in bytes as of `version` (by default, the latest)."""
        return sum(
            folder_bytes(self.spark, folder.path) for folder in self._cover(version)
        )

    def has_changes(self, version: int) -> bool:
        """Return whether `version` contains any upserts or tombstones."""
        return any(
            folder.partitions for folder in self._changes() if folder.last == version
        )

    def last_change(self) -> int:
        """Return the latest non-empty version, or -1 if there is none."""
        return max(
            (folder.last for folder in self._changes() if folder.partitions), default=-1
        )

    def changelog(
        self, start_version: int = 0, end_version: int | None = None
    ) -> DataFrame:
        """Return the upserts and tombstones from `start_version` to `end_version`, inclusive."""
        versions = range(
            start_version, (self.version if end_version is None else end_version) + 1
        )
        return self._scan(
            [folder for folder in self._changes() if folder.last in versions]
        )

    def follow(self) -> DataFrame:
        """Read the changelog as a stream. A version may appear twice if its write was retried."""
        reader = self.spark.readStream.schema(self._log_schema)
        return reader.option("recursiveFileLookup", "true").parquet(
            f"{self.path}/changes/v*"
        )

    def superseded(self) -> list[str]:
        """Return the paths of folders that are not needed to read or replay the latest version.

        They can be expired once every changelog consumer has processed them.
        """
        required = {*self._cover(self.version), *self._cover(self.version - 1)}
        return [
            f.path for f in self._folders if f not in required and f.last < self.version
        ]

    def _changes(self) -> list[VersionedFolder]:
        return [folder for folder in self._folders if not _is_merged(folder)]

    def _cover(self, version: int | None) -> list[VersionedFolder]:
        """Return the minimal set of folders covering all versions up to `version`, oldest first."""
        end_version = self.version if version is None else version
        selected_folders = []
        for folder in sorted(
            self._folders, key=lambda f: (-f.last, f.first, not _is_merged(f))
        ):
            if folder.last == end_version:
                selected_folders.insert(0, folder)
                end_version = folder.first - 1
        if end_version >= 0:
            raise FileNotFoundError(f"{self.path} lacks version {end_version}")
        return selected_folders

    def _scan(
        self, folders: list[VersionedFolder], bucket_id: int | None = None
    ) -> DataFrame:
        """Read the entries in `folders` in a single scan, optionally pruned to one bucket."""
        if bucket_id is None:
            paths = [folder.path for folder in folders if folder.partitions]
        else:
            paths = [
                f"{folder.path}/{name}={value}"
                for folder in folders
                for name, value in (
                    partition.split("=") for partition in folder.partitions
                )
                if name != self._bucket_name or int(value) == bucket_id
            ]
        if paths:
            reader = self.spark.read.schema(self._log_schema)
            return reader.option("recursiveFileLookup", "true").parquet(*paths)
        # The optimizer recognizes this as an empty relation and prunes the work that depends on it.
        return self.spark.range(0).drop("id").to(self._log_schema).limit(0)

    def _net(self, folders: list[VersionedFolder]) -> DataFrame:
        """Return the latest entry per key. The large, oldest folder only needs an anti join."""
        folders = [folder for folder in folders if folder.partitions]
        if len(folders) < 2:
            return self._scan(folders)
        base_df = self._scan(folders[:1])
        delta_df = self._scan(folders[1:])
        unchanged_df = base_df.join(delta_df.select(self.keys), self.keys, "left_anti")
        return unchanged_df.unionByName(
            get_latest_per_key(delta_df, self.keys, VERSION_COLUMN)
            if folders[2:]
            else delta_df
        )

    def _live(self, entries: DataFrame) -> DataFrame:
        return entries.filter(~F.col(TOMBSTONE)).select(self.schema.names)

    def _write(
        self, entries: DataFrame, subdir: str, start_version: int, end_version: int
    ) -> VersionedFolder:
        columns = [F.col(field.name).cast(field.dataType) for field in self._log_schema]
        bucket_col = self._bucket_name
        df = entries.select(columns).withColumn(bucket_col, self._bucket)
        if subdir == "merged":
            df = df.repartitionByRange(bucket_col, *self._order)
        df = df.sortWithinPartitions(bucket_col, *self._order)
        folder = write_folder(
            df,
            f"{self.path}/{subdir}",
            start_version,
            end_version,
            [bucket_col],
            **_SMALL_PAGE_OPTIONS,
        )
        self._folders.append(folder)
        return folder

    def _merge(self, end_version: int) -> None:
        num_versions, span = end_version + 1, 1
        while num_versions % (span * MERGE_WIDTH) == 0:
            span *= MERGE_WIDTH
        folders = [
            folder
            for folder in self._cover(end_version)
            if folder.first >= num_versions - span
        ]
        if len(folders) > 1:
            self._write(self._net(folders), "merged", folders[0].first, end_version)
