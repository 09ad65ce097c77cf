"""Resync the inventory from a fresh snapshot after the CDC feed has dropped changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.cdc.inventory import Inventory
from stockflow.operators.changelog import diff_tables, reconcile, union_all
from stockflow.operators.numbering import add_sequential_ids
from stockflow.plans.stock import on_hand
from stockflow.schemas import (
    MERGED_ROW_SCHEMA,
    LONG,
    PAIR_KEY,
    SOURCE_TABLES,
    TEXT,
    struct,
)
from stockflow.session import Store, new_temp_path, scratch
from stockflow.sinks.batch_log import BATCH_COLUMN, BatchLog
from stockflow.sinks.folders import claim_target
from stockflow.sources.masters import read_export
from stockflow.sources.tables import read_changes, read_table

CORRECTIONS_SCHEMA = struct(
    struct(table_name=TEXT, id=LONG, __seq=LONG, __op=TEXT, __deleted=TEXT),
    MERGED_ROW_SCHEMA,
)


def build_corrective_changes(
    replicas: Mapping[str, DataFrame],
    snapshot: Mapping[str, DataFrame],
    last_seq: int,
    store: Store,
) -> DataFrame:
    """Build the inserts, updates and deletes that make each replica match its snapshot.

    Each change gets a unique sequence number above `last_seq`. Deletes include the deleted row.
    """
    op = (
        F.when(F.col("old").isNull(), "c")
        .when(F.col("new").isNull(), "d")
        .otherwise("u")
    )
    diffs = union_all(
        diff_tables(replicas[table], snapshot_df, ["id"])
        .select("id", op.alias("__op"), F.coalesce("new", "old").alias("row"))
        .select(F.lit(table).alias("table_name"), "id", "__op", "row.*")
        for table, snapshot_df in snapshot.items()
    )
    keyed = store(diffs).withColumn("key", F.struct("table_name", "id"))
    sequenced, _ = add_sequential_ids(keyed, "key", "__seq", start=last_seq + 1)
    return sequenced.withColumn("__deleted", (F.col("__op") == "d").cast("string")).to(
        CORRECTIONS_SCHEMA
    )


def _split_by_table(changes: DataFrame) -> dict[str, DataFrame]:
    return {
        table: changes.filter(F.col("table_name") == table) for table in SOURCE_TABLES
    }


def run_resync_from_snapshot(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Resync the replicas, stock and alerts with the export to recover from dropped changes.

    Applies new rows from the change tables to the inventory at `target`, then the corrections,
    which are stored in `<target>/corrections`, partitioned by table. Fails if the stored stock
    still differs from the export. The job is idempotent: a rerun returns the latest corrections.
    """
    target = target or new_temp_path(spark, "resync")
    claim_target(spark, target, "resync_from_snapshot")
    inventory = Inventory(spark, target, whole_rows=True)
    # Write-ahead logs: a rerun can replay exactly the changes of a partially applied version.
    intake_log = BatchLog(spark, f"{target}/intake", CORRECTIONS_SCHEMA, ["table_name"])
    corrections_log = BatchLog(
        spark, f"{target}/corrections", CORRECTIONS_SCHEMA, ["table_name"]
    )

    def apply_pending_batch(log: BatchLog) -> None:
        if (version := log.version) > min(table.version for table in inventory.tables):
            inventory.apply(
                _split_by_table(log.read().filter(F.col(BATCH_COLUMN) == version)),
                version,
            )

    def log_and_apply(log: BatchLog, changes: DataFrame) -> None:
        if not changes.isEmpty():
            log.append(changes, inventory.alerts.version + 1)
            apply_pending_batch(log)

    apply_pending_batch(intake_log)
    apply_pending_batch(corrections_log)
    new_changes = (
        inventory.replicas[table]
        .later_than_stored(changes)
        .withColumn("table_name", F.lit(table))
        for table, changes in read_changes(spark, source).items()
    )
    log_and_apply(intake_log, union_all(new_changes))

    max_seq = (
        union_all([intake_log.read(), corrections_log.read()])
        .agg(F.max("__seq"))
        .first()[0]
    )
    live_rows = {table: replica.live() for table, replica in inventory.replicas.items()}
    snapshot = {table: read_table(spark, source, table) for table in SOURCE_TABLES}
    with scratch(spark) as store:
        log_and_apply(
            corrections_log,
            build_corrective_changes(live_rows, snapshot, max_seq or 0, store),
        )

    expected = on_hand(*read_export(spark, source))
    if mismatch_count := reconcile(inventory.stock.read(), expected, PAIR_KEY).count():
        raise RuntimeError(
            f"{mismatch_count} stock rows in {target} still differ from the snapshot"
        )
    return (
        corrections_log.read()
        .filter(F.col(BATCH_COLUMN) == corrections_log.version)
        .drop(BATCH_COLUMN)
    )
