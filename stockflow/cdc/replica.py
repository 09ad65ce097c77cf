"""Persisted replicas of source tables, kept in sync from their change feeds."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.cdc.envelopes import table_changes, unusable_envelopes
from stockflow.operators.changelog import changes_between, is_delete, get_latest_per_key
from stockflow.schemas import LONG, ROW_SCHEMAS, TEXT, struct
from stockflow.session import Store, cached, new_temp_path
from stockflow.sinks.keyed_table import KeyedTable
from stockflow.sinks.reports import publish
from stockflow.sources.tables import read_table

_CDC_METADATA_SCHEMA = struct(__seq=LONG, __deleted=TEXT)

# Each range of 2**24 consecutive ids maps to one bucket. Ids are sequential, so inserts touch few
# buckets and a correction touches only the bucket that contains its row.
ID_RUN_BITS = 24
REPLICA_BUCKETS = 64


def _is_newer_position(incoming: str, stored: str) -> Column:
    return F.col(stored).isNull() | (F.col(incoming) > F.col(stored))


class Replica:
    """Stores the latest change per id for a table, with all its columns or only `columns`.

    Deleted ids are kept as tombstones with their log position, so a late or duplicate insert cannot
    restore them. Each version contains only the changes that took effect.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: str, columns: Sequence[str] = ()
    ):
        self.columns = list(columns or ROW_SCHEMAS[table].names)
        schema = struct(
            StructType([ROW_SCHEMAS[table][name] for name in self.columns]),
            _CDC_METADATA_SCHEMA,
        )
        bucket_key = F.shiftright("id", ID_RUN_BITS)
        self.table = KeyedTable(
            spark, path, schema, ["id"], REPLICA_BUCKETS, [bucket_key]
        )
        self._retracted: dict[int, DataFrame] = {}
        self._store: Store | None = None

    @contextmanager
    def keeping_retracted(self, store: Store) -> Iterator[None]:
        """Within this context, persist the old rows that `apply` looks up for `retracted` to reuse.

        Scattered ids touch most pages of the table, so each extra lookup is nearly a full scan.
        """
        self._store = store
        try:
            yield
        finally:
            self._store, self._retracted = None, {}

    def seed(self, snapshot: DataFrame) -> None:
        """Load exported rows with a null log position. No-op if already initialised."""
        self.table.upsert(
            snapshot.withColumns(
                {name: F.lit(None) for name in _CDC_METADATA_SCHEMA.names}
            ),
            0,
        )

    def apply(self, changes: DataFrame | None, version: int | None = None) -> None:
        """Upsert any flattened changes that are newer than the stored rows."""
        version = self.table.version + 1 if version is None else version
        if (
            changes is None
            or version <= self.table.version
            or version
            and changes.isEmpty()
        ):
            self.table.upsert(self.table.read(-1), version)
            return
        changes = changes.select(self.table.schema.names)
        if version == 0:
            self.table.start(get_latest_per_key(changes.repartitionByRange("id")))
            return
        with cached(get_latest_per_key(changes)) as latest_changes:
            stored = self.table.lookup(latest_changes.select("id"))
            if self._store:
                incoming = latest_changes.select("id", F.col("__seq").alias("incoming"))
                stored = self._store(stored.join(incoming, "id"))
                replaced = stored.filter(_is_newer_position("incoming", "__seq"))
                self._retracted = {version: self._existing(replaced)}
            self.table.upsert(
                self.later_than_stored(latest_changes, stored=stored), version
            )

    def later_than_stored(
        self,
        changes: DataFrame,
        version: int | None = None,
        stored: DataFrame | None = None,
    ) -> DataFrame:
        """Return changes newer than the stored log position for their id, now or as of `version`.

        Pass `stored` to skip the lookup if the stored rows for these ids are already available.
        """
        stored = (
            self.table.lookup(changes.select("id"), version)
            if stored is None
            else stored
        )
        with_stored_seq = changes.join(
            stored.select("id", F.col("__seq").alias("stored")), "id", "left"
        )
        return with_stored_seq.filter(_is_newer_position("__seq", "stored")).drop(
            "stored"
        )

    def live(self, version: int | None = None) -> DataFrame:
        """Return non-deleted rows, now or as of `version`, with the `__seq` that wrote each."""
        return self._existing(self.table.read(version))

    def lookup(self, ids: DataFrame, version: int) -> DataFrame:
        """Return non-deleted rows as of `version` for `ids`, a single-column DataFrame."""
        return self._existing(self.table.lookup(ids.toDF("id"), version))

    def changed_ids(self, version: int) -> DataFrame:
        """Return the ids inserted, updated or deleted in `version`."""
        return self.table.changelog(version, version).select("id")

    def added(self, version: int) -> DataFrame:
        """Return the after images of rows inserted or updated in `version`."""
        return self._existing(self.table.changelog(version, version))

    def retracted(self, version: int) -> DataFrame:
        """Return the before images of rows deleted or updated in `version`."""
        if not self.table.has_changes(version):
            return self.live(-1)
        if version not in self._retracted:
            self._retracted = {
                version: self.lookup(self.changed_ids(version), version - 1)
            }
        return self._retracted[version]

    def _existing(self, df: DataFrame) -> DataFrame:
        return df.filter(~is_delete()).select(*self.columns, "__seq")


class ReplicaIndex:
    """A secondary index on a replica, stored as `table` at `path` and sorted by `index_columns`.

    It contains the id and either all other columns or only `columns`, for rows that satisfy `where`
    and have no nulls in `index_columns`.
    """

    def __init__(
        self,
        replica: Replica,
        path: str,
        index_columns: Sequence[str],
        columns: Sequence[str] = (),
        where: Column | None = None,
    ):
        self._replica = replica
        self._where = F.lit(True) if where is None else where
        keys = [*index_columns, "id"]
        fields = [
            replica.table.schema[name]
            for name in [*keys, *(columns or replica.columns)]
        ]
        self.table = KeyedTable(
            replica.table.spark, path, StructType(fields), keys, buckets=1
        )

    def follow(self, version: int) -> None:
        """Apply a replica version's changes to the index under the same version number."""
        keys = self.table.keys
        column_names = self.table.schema.names
        old_rows, new_rows = (
            df.filter(self._where).dropna(subset=keys).select(column_names)
            for df in (self._replica.retracted(version), self._replica.added(version))
        )
        if version == 0:
            self.table.start(new_rows.repartitionByRange(*keys))
        else:
            self.table.upsert(changes_between(old_rows, new_rows, keys), version)


def merge_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge flattened changes into `df` by id, applying upserts and deletes."""
    latest_changes = get_latest_per_key(
        changes.select(*df.columns, *_CDC_METADATA_SCHEMA.names)
    )
    unchanged_rows = df.join(latest_changes, "id", "left_anti")
    return unchanged_rows.unionByName(
        latest_changes.filter(~is_delete()).select(df.columns)
    )


def run_merge_ledger_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change log into a replica of the exported ledger.

    The replica is stored at `<target>/ledger`. Envelopes without a usable image are quarantined in
    `<target>/set_aside`. The merge is idempotent: replaying the same log changes no rows. The
    export is loaded only on the first run, so a new export needs a new target.
    """
    target = target or new_temp_path(spark, "merged_ledger")
    envelopes = read_table(spark, source, "change_envelopes")
    ledger = Replica(spark, f"{target}/ledger", "stock_movements")
    ledger.seed(read_table(spark, source, "stock_movements"))
    ledger.apply(table_changes(envelopes, "stock_movements"))
    publish(unusable_envelopes(envelopes, ["stock_movements"]), f"{target}/set_aside")
    return ledger.live().withColumnRenamed("__seq", "last_lsn")
