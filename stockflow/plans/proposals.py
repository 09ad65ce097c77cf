"""Resolve, simulate and post movements that planners propose by SKU and warehouse code."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.grading import needs_reorder, severity
from stockflow.functions.movements import MOVEMENT_TYPES, has_movement_type
from stockflow.functions.times import timestamp_literal
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.operators.numbering import add_sequential_ids
from stockflow.periods import utc_now
from stockflow.plans.stock import on_hand, aggregate_by_pair
from stockflow.rules import MAX_LENGTHS
from stockflow.schemas import LONG, PAIR_KEY, ROW_SCHEMAS, struct
from stockflow.session import materialize, new_temp_path
from stockflow.sinks.keyed_table import KeyedTable
from stockflow.sinks.reports import publish
from stockflow.sources.masters import MasterTables, read_export, read_masters
from stockflow.sources.tables import inline_table, read_table

LOAD_USER_ID = 1

# `line_id` links each loaded movement to the proposed line it came from.
LOADED_LEDGER_SCHEMA = struct(ROW_SCHEMAS["stock_movements"], line_id=LONG)


def propose_movement(
    spark: SparkSession, sku: str, warehouse_code: str, movement_type: str, qty: int
) -> DataFrame:
    """Build a single-line plan for a quick dry run."""
    line = {
        "sku": sku,
        "warehouse_code": warehouse_code,
        "type": movement_type,
        "qty": qty,
    }
    return inline_table(
        spark, "proposed_movements", [{"line_id": 1, "plan_id": 1, **line}]
    )


def resolve_movements(
    proposed: DataFrame, masters: MasterTables, every_bin: bool = False
) -> DataFrame:
    """Deduplicate and validate proposed lines, adding `product_id`, `location_id` and `status`.

    The status is 'ok' or the first validation error. Each line resolves to the lowest product id
    for its SKU and the lowest bin id in its warehouse. With `every_bin`, the line is repeated for
    each bin in the warehouse instead.
    """
    products = masters.products.groupBy("sku").agg(F.min("id").alias("product_id"))
    warehouse_bins = masters.warehouses.select(
        F.col("id").alias("warehouse_id"), F.col("code").alias("warehouse_code")
    ).join(
        masters.locations.select("warehouse_id", F.col("id").alias("location_id")),
        "warehouse_id",
        "left",
    )
    if not every_bin:
        min_id_aggs = [
            F.min(name).alias(name) for name in ("warehouse_id", "location_id")
        ]
        warehouse_bins = warehouse_bins.groupBy("warehouse_code").agg(*min_id_aggs)
    status = (
        F.when(F.col("product_id").isNull(), "unknown_sku")
        .when(F.col("warehouse_id").isNull(), "unknown_warehouse")
        .when(F.col("location_id").isNull(), "no_bin")
        .when(F.col("type").isNull() | ~has_movement_type(*MOVEMENT_TYPES), "bad_type")
        .when(F.col("qty").isNull(), "missing_qty")
        .when(F.length("reference_no") > MAX_LENGTHS["reference_no"], "long_reference")
        .otherwise("ok")
    )
    return (
        proposed.distinct()
        .join(prepare_for_skew_join(products), "sku", "left")
        .join(prepare_for_skew_join(warehouse_bins), "warehouse_code", "left")
        .select(*proposed.columns, "product_id", "location_id", status.alias("status"))
    )


def filter_valid_lines(resolved: DataFrame) -> DataFrame:
    """Return the resolved lines that passed validation."""
    return resolved.filter(F.col("status") == "ok")


def with_proposed_movements(movements: DataFrame, resolved: DataFrame) -> DataFrame:
    """Union the ledger with the valid proposed lines, without writing anything."""
    valid_lines = filter_valid_lines(resolved).select(
        "product_id", "location_id", "type", "qty", "reference_no"
    )
    return movements.unionByName(valid_lines, allowMissingColumns=True)


def _reorder_points(masters: MasterTables) -> DataFrame:
    """Return the highest reorder point per SKU, since plans reference SKUs, not product ids."""
    return prepare_for_skew_join(
        masters.products.groupBy("sku").agg(F.max("min_stock").alias("min_stock"))
    )


def what_if_alerts(
    movements: DataFrame, masters: MasterTables, proposed: DataFrame
) -> DataFrame:
    """Return the alerts that would be active if all valid proposed lines were posted."""
    ledger = with_proposed_movements(movements, resolve_movements(proposed, masters))
    return (
        on_hand(ledger, masters)
        .select(F.col("warehouse_code").alias("warehouse"), "sku", "on_hand")
        .join(_reorder_points(masters), "sku")
        .filter(needs_reorder())
        .select(
            "warehouse", "sku", "on_hand", "min_stock", severity().alias("severity")
        )
    )


def plan_impact(
    movements: DataFrame, masters: MasterTables, proposed: DataFrame
) -> DataFrame:
    """Compare stock and severity per affected pair before and after each plan, in isolation."""
    plan_totals = (
        filter_valid_lines(resolve_movements(proposed, masters))
        .groupBy("plan_id", *PAIR_KEY)
        .agg(F.sum("qty").alias("planned_qty"))
    )
    current_qty = F.coalesce("on_hand", F.lit(0))
    return (
        plan_totals.join(_reorder_points(masters), "sku")
        .join(
            prepare_for_skew_join(
                on_hand(movements, masters).select(*PAIR_KEY, "on_hand")
            ),
            PAIR_KEY,
            "left",
        )
        .withColumns(
            {
                "old_on_hand": current_qty,
                "new_on_hand": current_qty + F.col("planned_qty"),
            }
        )
        .select(
            "plan_id",
            *PAIR_KEY,
            "min_stock",
            "old_on_hand",
            "new_on_hand",
            severity("old_on_hand").alias("old_severity"),
            severity("new_on_hand").alias("new_severity"),
        )
    )


def insert_with_new_ids(
    table: KeyedTable, df: DataFrame, key: str, now: dt.datetime
) -> None:
    """Insert rows, unique by `key`, with the next sequential ids and timestamps set to `now`."""
    max_id = table.read().agg(F.max("id")).first()[0]
    df, row_count = add_sequential_ids(df, key, "id", start=max(max_id or 0, 0) + 1)
    if row_count:
        table.upsert(
            df.withColumns(
                {
                    "created_at": timestamp_literal(now),
                    "updated_at": timestamp_literal(now),
                }
            )
        )


def append_movements(
    ledger: KeyedTable,
    resolved: DataFrame,
    now: dt.datetime,
    user_id: int = LOAD_USER_ID,
) -> None:
    """Append the valid lines that are not already in the stored ledger."""
    posted_line_ids = (
        ledger.read().filter(F.col("line_id").isNotNull()).select("line_id")
    )
    new_lines = (
        filter_valid_lines(resolved)
        .join(posted_line_ids, "line_id", "left_anti")
        .withColumns({"note": F.lit(None), "user_id": F.lit(user_id)})
    )
    insert_with_new_ids(ledger, new_lines, "line_id", now)


def run_resolve_movements(spark: SparkSession, source: str) -> DataFrame:
    """Validate proposed lines against the master data without posting them."""
    proposed = read_table(spark, source, "proposed_movements")
    return resolve_movements(proposed, read_masters(spark, source)).select(
        "line_id", "plan_id", "product_id", "location_id", "qty", "status"
    )


def run_what_if_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Preview the alerts with all valid proposed lines applied, without writing anything."""
    proposed = read_table(spark, source, "proposed_movements")
    return what_if_alerts(*read_export(spark, source), proposed)


def run_plan_impact(spark: SparkSession, source: str) -> DataFrame:
    """Preview each plan in isolation to see which would raise or clear an alert."""
    return plan_impact(
        *read_export(spark, source), read_table(spark, source, "proposed_movements")
    )


def run_load_movements(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Post the proposed lines to a stored copy of the ledger and return its stock with severity.

    The copy is `<target>/ledger`, and invalid lines go to `<target>/rejected` with their status.
    Reruns are idempotent. The export is copied only on the first run, so a new export needs a new
    target.
    """
    target = target or new_temp_path(spark, "loaded_ledger")
    movements, masters = read_export(spark, source)
    ledger = KeyedTable(
        spark, f"{target}/ledger", LOADED_LEDGER_SCHEMA, ["id"], buckets=1
    )
    ledger.upsert(movements.withColumn("line_id", F.lit(None)), version=0)

    proposed = read_table(spark, source, "proposed_movements")
    resolved = materialize(resolve_movements(proposed, masters))
    publish(resolved.filter(F.col("status") != "ok"), f"{target}/rejected")
    append_movements(ledger, resolved, now or utc_now())

    sums = {
        "on_hand": F.col("qty"),
        "loaded_lines": F.col("line_id").isNotNull().cast("int"),
    }
    return aggregate_by_pair(ledger.read(), masters, sums).select(
        *PAIR_KEY, "min_stock", *sums, severity().alias("severity")
    )
