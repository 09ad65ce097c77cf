"""Reconcile tables and stock replayed from the change feeds against the source database export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import concat_matching_names
from stockflow.operators.changelog import current_state, reconcile
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.plans.stock import aggregate_by_pair
from stockflow.schemas import BIN_KEY, PAIR_KEY
from stockflow.sources.masters import DETAIL_COLUMNS, MasterTables, read_export
from stockflow.sources.tables import read_changes, read_table


def reconcile_stock(
    changes: Mapping[str, DataFrame], movements: DataFrame, masters: MasterTables
) -> DataFrame:
    """Return pairs whose stock or reorder point differs between replayed feeds and the export."""

    def compute_stock(ledger: DataFrame, master_tables: MasterTables) -> DataFrame:
        pairs = aggregate_by_pair(ledger, master_tables, sums={"on_hand": F.col("qty")})
        return pairs.select(*PAIR_KEY, "on_hand", "min_stock")

    streamed_stock = compute_stock(
        current_state(changes["stock_movements"], [*BIN_KEY, "qty"]),
        MasterTables.each(
            lambda table: prepare_for_skew_join(
                current_state(changes[table], [*DETAIL_COLUMNS[table]])
            )
        ),
    )
    return reconcile(
        streamed_stock, compute_stock(movements, masters), PAIR_KEY
    ).select(
        *PAIR_KEY,
        "status",
        F.col("derived.on_hand").alias("streamed_on_hand"),
        F.col("truth.on_hand").alias("batch_on_hand"),
        F.col("derived.min_stock").alias("streamed_min_stock"),
        F.col("truth.min_stock").alias("batch_min_stock"),
    )


def reconcile_ledger(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the movements and fields that differ between the replayed feed and the ledger."""
    actual = F.col("derived")
    expected = F.col("truth")
    mismatched_fields = concat_matching_names(
        {
            name: ~actual[name].eqNullSafe(expected[name])
            for name in ledger.columns
            if name != "id"
        }
    )
    return reconcile(current_state(changes, ledger.columns), ledger, ["id"]).select(
        "id",
        "status",
        F.when(F.col("status") == "different", mismatched_fields).alias("fields"),
        actual["qty"].alias("replica_qty"),
        expected["qty"].alias("ledger_qty"),
    )


def run_reconcile_stock(spark: SparkSession, source: str) -> DataFrame:
    """Report stock mismatches between the feeds and the export. Returns no rows if they agree."""
    return reconcile_stock(read_changes(spark, source), *read_export(spark, source))


def run_reconcile_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Trace stock mismatches to movements that are missing or corrupted in the feed."""
    changes = read_table(spark, source, "movement_changes")
    return reconcile_ledger(changes, read_table(spark, source, "stock_movements"))
