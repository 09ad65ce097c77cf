"""Reconstruct past row versions, point-in-time state and alerts from the change topics."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import map_lookup
from stockflow.functions.grading import needs_reorder, severity
from stockflow.functions.times import timestamp_literal
from stockflow.operators.changelog import is_delete, is_new_row, union_all
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.operators.running import (
    Ordering,
    running_max,
    previous_non_null,
    running,
    total,
)
from stockflow.periods import MONTH_ENDS
from stockflow.plans.stock import aggregate_by_pair
from stockflow.schemas import BIN_KEY, CONTENT_SCHEMAS, PAIR_KEY
from stockflow.session import materialize
from stockflow.sources.masters import DETAIL_COLUMNS, MasterTables, with_warehouse_id
from stockflow.sources.tables import read_changes, read_table


def product_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product, with validity intervals in publish time.

    No-op updates create no version. A delete closes the current version without opening a new one.
    """
    content = F.when(~is_delete(), F.struct(*CONTENT_SCHEMAS["products"].names))
    states = changes.select("id", "__seq", "rowtime", content.alias("state")).distinct()
    ordering = Ordering(states, ["id"], ["__seq"])
    transitions = ordering.running(
        states, before=previous_non_null(F.struct("state"))
    ).filter(~F.col("state").eqNullSafe(F.col("before.state")))
    opens_version = F.col("state").isNotNull()
    closes_version = F.col("before.state").isNotNull()
    versioned = ordering.running(transitions, opened=total(opens_version.cast("int")))
    # Each transition closes a version, opens the next one, or both.
    closed_version_no = F.when(
        closes_version, F.col("opened") - opens_version.cast("int")
    )
    opened_version_no = F.when(opens_version, F.col("opened"))
    is_start = F.col("edge") == 1
    return (
        versioned.select(
            "*",
            F.posexplode(F.array(closed_version_no, opened_version_no)).alias(
                "edge", "version_no"
            ),
        )
        .filter(F.col("version_no").isNotNull())
        .groupBy("id", "version_no")
        .agg(
            F.max(F.when(is_start, F.col("state"))).alias("state"),
            F.max(F.when(is_start, F.col("rowtime"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("rowtime"))).alias("valid_to"),
        )
        .select(
            F.col("id").alias("product_id"),
            F.col("version_no").cast("int"),
            "state.*",
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def product_as_of(movement_changes: DataFrame, product_changes: DataFrame) -> DataFrame:
    """As-of join each new movement to the product version in effect at its publish time.

    The match is the version with the highest log position published by then. Both feeds are unioned
    into one timeline per product, which avoids joining each movement to every product version.
    """
    movements = (
        movement_changes.filter(is_new_row())
        .select(
            "__seq", F.col("id").alias("movement_id"), "product_id", "qty", "rowtime"
        )
        .distinct()
    )
    details = F.struct(F.col("__seq").alias("product_seq"), "sku", "unit", "min_stock")
    versions = product_changes.select(
        F.col("id").alias("product_id"),
        "rowtime",
        "__seq",
        F.struct("__seq", F.when(~is_delete(), details).alias("live")).alias("version"),
    ).distinct()
    timeline = union_all([movements, versions]).withColumn(
        "is_movement", F.col("version").isNull()
    )
    order_by = ["rowtime", "is_movement", "__seq"]
    return (
        running(
            timeline, ["product_id"], order_by, in_force=running_max(F.col("version"))
        )
        .filter("is_movement")
        .select(
            F.col("__seq").alias("seq"),
            "movement_id",
            "product_id",
            "qty",
            "rowtime",
            "in_force.live.*",
        )
    )


def ledger_retractions(changes: DataFrame) -> DataFrame:
    """Convert ledger changes to signed additions and retractions that a running sum can consume.

    A delete contains only its id, so the values to retract come from the previous change.
    """
    distinct_changes = changes.select(
        "id", "__seq", *BIN_KEY, "qty", (~is_delete()).alias("live")
    ).distinct()
    after_image = F.struct("live", *BIN_KEY, "qty")
    deltas = [
        F.struct(
            row["live"].alias("live"),
            F.lit(kind).alias("kind"),
            *[row[key].alias(key) for key in BIN_KEY],
            (row["qty"].cast("long") * sign).alias("qty_delta"),
        )
        for kind, row, sign in (
            ("add", after_image, 1),
            ("retract", F.col("before"), -1),
        )
    ]
    return (
        running(
            distinct_changes, ["id"], ["__seq"], before=previous_non_null(after_image)
        )
        .select("__seq", "id", F.inline(F.array(*deltas)))
        .filter("live")
        .select(
            F.col("__seq").alias("seq"),
            "kind",
            F.col("id").alias("movement_id"),
            *BIN_KEY,
            "qty_delta",
        )
    )


def _get_multi_version_changes(table: str, changes: DataFrame) -> DataFrame:
    """Return the distinct changes for ids with multiple versions, with `values` cast to strings.

    Nearly every movement is written only once, and finding the rest needs only two narrow columns.
    """
    multi_version_flags = changes.groupBy("id").agg(
        (F.min("__seq") < F.max("__seq")).alias("has_several")
    )
    values = F.array(
        *[F.col(name).cast("string") for name in CONTENT_SCHEMAS[table].names]
    )
    return (
        changes.join(
            prepare_for_skew_join(multi_version_flags.filter("has_several")),
            "id",
            "left_semi",
        )
        .select("id", "__seq", "rowtime", F.when(~is_delete(), values).alias("values"))
        .distinct()
        .withColumn("table_name", F.lit(table))
    )


def change_trail(changes: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per field changed by an update, with its old and new values as strings."""
    versions = materialize(
        union_all(
            _get_multi_version_changes(table, df) for table, df in changes.items()
        )
    )
    transitions = running(
        versions,
        ["table_name", "id"],
        ["__seq"],
        before=previous_non_null(F.struct("values")),
    )
    field_names = map_lookup(
        F.col("table_name"), {table: CONTENT_SCHEMAS[table].names for table in changes}
    )
    return (
        transitions.filter(F.col("values") != F.col("before.values"))
        .select("*", F.posexplode("values").alias("place", "new_value"))
        .select(
            "table_name",
            F.col("__seq").alias("seq"),
            F.get(field_names, "place").alias("field"),
            "id",
            F.get("before.values", "place").alias("old_value"),
            "new_value",
            F.col("rowtime").alias("changed_at"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _snapshots_as_of(
    changes: DataFrame, columns: Sequence[str], cutoffs: Sequence[dt.date]
) -> DataFrame:
    """Return a table snapshot per `cutoff`, using one shuffle for any number of cutoffs."""
    row = F.when(~is_delete(), F.struct(*columns))

    def get_state_at(cutoff: dt.date) -> Column:
        seq_before_cutoff = F.when(
            F.col("rowtime") < timestamp_literal(cutoff), F.col("__seq")
        )
        return F.struct(
            timestamp_literal(cutoff).alias("cutoff"),
            F.max_by(row, seq_before_cutoff).alias("row"),
        )

    return (
        changes.filter(F.col("rowtime") < timestamp_literal(max(cutoffs)))
        .groupBy("id")
        .agg(F.array(*map(get_state_at, set(cutoffs))).alias("states"))
        .select(F.inline("states"))
        .filter(F.col("row").isNotNull())
        .select("cutoff", "row.*")
    )


def stock_as_of(
    changes: Mapping[str, DataFrame], cutoffs: Sequence[dt.date]
) -> DataFrame:
    """Compute stock as of each cutoff, using the codes, bins and reorder points in effect then.

    Only changes published before the cutoff count, so later corrections never alter a past figure.
    """
    masters = MasterTables.each(
        lambda table: _snapshots_as_of(
            changes[table], [*DETAIL_COLUMNS[table]], cutoffs
        )
    )
    movements = _snapshots_as_of(changes["stock_movements"], [*BIN_KEY, "qty"], cutoffs)
    stock = aggregate_by_pair(
        movements, masters, sums={"on_hand": F.col("qty")}, within=["cutoff"]
    )
    return stock.select("cutoff", *PAIR_KEY, "on_hand", "min_stock")


def alert_changelog(
    movement_changes: DataFrame, product_changes: DataFrame, locations: DataFrame
) -> DataFrame:
    """Replay changes in log order to derive every upsert and tombstone for the alert topic.

    Both new movements and reorder point changes trigger them. A product cannot be low on stock at a
    warehouse before its first movement there.
    """
    key = ["warehouse_id", "product_id"]
    new_rows = movement_changes.filter(is_new_row())
    movements = (
        with_warehouse_id(new_rows, locations).select(*key, "__seq", "qty").distinct()
    )
    reorder_points = product_changes.select(
        F.col("id").alias("product_id"),
        "__seq",
        F.when(is_delete(), 0).otherwise(F.col("min_stock")).alias("new_point"),
    ).distinct()
    stocked_pairs = with_warehouse_id(
        new_rows.select(BIN_KEY).distinct(), locations
    ).select(key)
    warehouse_reorder_points = materialize(
        reorder_points.join(stocked_pairs.distinct(), "product_id")
    )

    is_movement = F.col("is_movement")
    running_stock = running(
        union_all([movements, warehouse_reorder_points]).withColumn(
            "is_movement", F.col("qty").isNotNull()
        ),
        key,
        ["__seq", "is_movement"],
        on_hand=total(F.col("qty")),
        movements=total(is_movement.cast("int")),
        point_before=previous_non_null(F.col("new_point")),
    ).withColumns(
        {
            "min_stock": F.coalesce("new_point", "point_before", F.lit(0)),
            "old_min_stock": F.coalesce("point_before", F.lit(0)),
            "old_on_hand": F.col("on_hand") - F.coalesce("qty", F.lit(0)),
        }
    )
    is_low = (F.col("movements") > 0) & needs_reorder()
    has_prior_movement = F.col("movements") > is_movement.cast("int")
    was_low = has_prior_movement & needs_reorder("old_on_hand", "old_min_stock")
    has_changed = (F.col("on_hand") != F.col("old_on_hand")) | (
        F.col("min_stock") != F.col("old_min_stock")
    )
    return running_stock.filter((is_low != was_low) | (is_low & has_changed)).select(
        *key,
        F.col("__seq").alias("seq"),
        F.when(is_movement, "movement").otherwise("product").alias("cause"),
        F.when(is_low, "upsert").otherwise("tombstone").alias("action"),
        "on_hand",
        "min_stock",
        severity().alias("severity"),
    )


def run_product_history(spark: SparkSession, source: str) -> DataFrame:
    """Build a slowly changing product dimension from the product changes."""
    return product_history(read_table(spark, source, "product_changes"))


def run_product_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Enrich new movements with the SKU, unit and reorder point as of their publish time."""
    changes = read_changes(spark, source)
    return product_as_of(changes["stock_movements"], changes["products"])


def run_ledger_retractions(spark: SparkSession, source: str) -> DataFrame:
    """Convert corrections and deletes to signed quantity deltas for consumers that can only sum."""
    return ledger_retractions(read_table(spark, source, "movement_changes"))


def run_change_trail(spark: SparkSession, source: str) -> DataFrame:
    """Build a field-level audit trail of all updates to source rows."""
    return change_trail(read_changes(spark, source))


def run_stock_as_of(
    spark: SparkSession, source: str, cutoffs: Sequence[dt.date] = MONTH_ENDS
) -> DataFrame:
    """Reproduce the stock figures that were reported at past month ends."""
    return stock_as_of(read_changes(spark, source), cutoffs)


def run_alert_changelog(spark: SparkSession, source: str) -> DataFrame:
    """Replay the feeds to reconstruct every message expected on the alert topic."""
    changes = read_changes(spark, source)
    locations = read_table(spark, source, "locations")
    return alert_changelog(changes["stock_movements"], changes["products"], locations)
