"""Incremental aggregations over the append-only movement stream.

Movements are aggregated by location and product ID before being joined to the exported master
tables. Joining the raw stream would cause skew by sending all rows of a hot product to one task.

Movement updates and deletes are ignored here; `stockflow.streaming.inventory` handles them.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.movements import has_movement_type, units_out
from stockflow.functions.times import (
    MICROS_PER_MINUTE,
    to_utc_date,
    epoch_micros,
    floor_div,
)
from stockflow.plans.ledger import velocity, time_windows
from stockflow.plans.stock import stock_balance
from stockflow.schemas import BIN_KEY, BY_SKU, PAIR_KEY
from stockflow.sinks.keyed_table import DEFAULT_BUCKETS
from stockflow.sources.masters import MasterTables, read_masters
from stockflow.streaming.facts import Facts
from stockflow.streaming.job import (
    DEFAULT_TRIGGER,
    Lookup,
    TriggerConfig,
    StreamJob,
    View,
)
from stockflow.streaming.repeats import new_movements

# Target Parquet output per task for sliding windows. Sorting needs about 20 times this size.
WINDOW_BYTES_PER_TASK = 4 * 1024**2


def _sku_lookup(masters: MasterTables) -> DataFrame:
    return masters.products.select(F.col("id").alias("product_id"), "sku")


def stream_on_hand(changes: DataFrame, masters: MasterTables) -> View:
    """Build a view of on-hand stock per warehouse and SKU."""

    def get_refresh_scope(
        changed_df: DataFrame, _: Lookup
    ) -> tuple[DataFrame, DataFrame]:
        skus = (
            _sku_lookup(masters)
            .join(changed_df, "product_id", "left_semi")
            .select("sku")
            .distinct()
        )
        return _sku_lookup(masters).join(skus, "sku").select("product_id"), skus

    movements = new_movements(
        changes, *BIN_KEY, F.col("qty").cast("long"), "created_at"
    )
    return View(
        facts=Facts(movements, BIN_KEY, {"qty": F.sum, "created_at": F.max}),
        build=lambda totals: stock_balance(masters.attach(totals)),
        key=PAIR_KEY,
        scope=get_refresh_scope,
        order_by=BY_SKU,
    )


def _initial_movement_count() -> Column:
    return F.lit(1).cast("long").alias("movement_count")


def _shipments_per_period(
    changes: DataFrame, period_name: str, period: Column
) -> Facts:
    qty_shipped = units_out().alias("qty_shipped")
    shipments = new_movements(
        changes.filter(has_movement_type("out")),
        period.alias(period_name),
        *BIN_KEY,
        qty_shipped,
        _initial_movement_count(),
    )
    return Facts(
        shipments,
        [period_name, *BIN_KEY],
        {"qty_shipped": F.sum, "movement_count": F.sum},
    )


def shipments_per_pane(changes: DataFrame, minutes: int) -> Facts:
    """Aggregate shipments by location, product and tumbling publish-time pane (start: `time`)."""
    return _shipments_per_period(
        changes, "time", time_windows("rowtime", minutes)["start"]
    )


def stream_velocity(
    changes: DataFrame,
    masters: MasterTables,
    size_minutes: int = 60,
    slide_minutes: int | None = None,
) -> View:
    """Build a view of shipments per publish-time window, warehouse and SKU.

    Overlapping windows share pre-aggregated panes, so each movement is stored only once. A
    late-arriving row updates the windows it belongs to.
    """
    pane_minutes = math.gcd(size_minutes, slide_minutes or size_minutes)
    pane_interval = F.lit(dt.timedelta(minutes=pane_minutes))
    windows_per_pane = math.ceil(size_minutes / slide_minutes) if slide_minutes else 1

    def build_range_partitioned(panes: DataFrame, stored_bytes: int) -> DataFrame:
        # Spark would size tasks by the input panes rather than by the expanded windows they sort.
        required_tasks = math.ceil(
            stored_bytes * windows_per_pane / WINDOW_BYTES_PER_TASK
        )
        num_tasks = max(
            required_tasks, panes.sparkSession.sparkContext.defaultParallelism
        )
        return velocity(panes, masters, size_minutes, slide_minutes, num_tasks)

    def get_refresh_scope(
        changed_df: DataFrame, _: Lookup
    ) -> tuple[DataFrame, DataFrame]:
        windows = (
            changed_df.join(_sku_lookup(masters), "product_id")
            .select(time_windows("time", size_minutes, slide_minutes), "sku")
            .distinct()
        )
        pane_start = F.explode(
            F.sequence(
                "window.start", F.col("window.end") - pane_interval, pane_interval
            )
        )
        fact_keys = windows.join(_sku_lookup(masters), "sku").select(
            pane_start.alias("time"), "product_id"
        )
        return fact_keys, windows.select(
            F.col("window.start").alias("window_start"), "sku"
        )

    return View(
        facts=shipments_per_pane(changes, pane_minutes),
        build=lambda panes: velocity(panes, masters, size_minutes, slide_minutes),
        key=["window_start", *PAIR_KEY],
        scope=get_refresh_scope,
        order_by=["window_start", *BY_SKU],
        build_in_ranges=build_range_partitioned if windows_per_pane > 1 else None,
    )


def top_movers(shipments: DataFrame, masters: MasterTables, top_n: int) -> DataFrame:
    """Return the most-shipped SKUs per warehouse and day. The rank limit applies pre-shuffle."""
    rank_window = Window.partitionBy("ship_date", "warehouse_code").orderBy(
        F.desc("qty_shipped"), "sku"
    )
    return (
        masters.attach(shipments)
        .groupBy("ship_date", *PAIR_KEY)
        .agg(F.sum("qty_shipped").alias("qty_shipped"))
        .filter(F.col("qty_shipped") > 0)
        .withColumn("site_rank", F.row_number().over(rank_window))
        .filter(F.col("site_rank") <= top_n)
        .select("ship_date", "warehouse_code", "site_rank", "sku", "qty_shipped")
    )


def stream_top_movers(
    changes: DataFrame, masters: MasterTables, top_n: int = 10
) -> View:
    """Build a SKU ranking per publish date and warehouse. Late rows update their own ranking."""
    warehouses = masters.warehouses.selectExpr(
        "id AS warehouse_id", "code AS warehouse_code"
    )
    locations = masters.locations.selectExpr("id AS location_id", "warehouse_id")
    locations = locations.join(warehouses, "warehouse_id")

    def get_refresh_scope(
        changed_df: DataFrame, _: Lookup
    ) -> tuple[DataFrame, DataFrame]:
        ranking_keys = (
            changed_df.join(locations, "location_id")
            .select("ship_date", "warehouse_code")
            .distinct()
        )
        return (
            ranking_keys.join(locations, "warehouse_code").select(
                "ship_date", "location_id"
            ),
            ranking_keys,
        )

    daily_shipments = _shipments_per_period(
        changes, "ship_date", to_utc_date("rowtime")
    )
    return View(
        facts=daily_shipments._replace(key=["ship_date", "location_id", "product_id"]),
        build=lambda shipments: top_movers(shipments, masters, top_n),
        key=["ship_date", "warehouse_code", "site_rank"],
        scope=get_refresh_scope,
    )


def _time_slot(timestamp_col: str, gap_minutes: int) -> Column:
    return floor_div(epoch_micros(timestamp_col), gap_minutes * MICROS_PER_MINUTE)


def operator_activity(changes: DataFrame, gap_minutes: int) -> Facts:
    """Aggregate activity per operator and time slot. A slot is too short to hold a session gap."""
    movements = new_movements(
        changes.filter(F.col("created_at").isNotNull()),
        "user_id",
        _time_slot("created_at", gap_minutes).alias("slot"),
        F.col("created_at").alias("first_at"),
        F.col("created_at").alias("last_at"),
        _initial_movement_count(),
        F.when(has_movement_type("out"), units_out()).otherwise(0).alias("qty_shipped"),
        has_movement_type("adjust").cast("long").alias("adjustments"),
    )
    sum_measures = dict.fromkeys(
        ["movement_count", "qty_shipped", "adjustments"], F.sum
    )
    return Facts(
        movements,
        ["user_id", "slot"],
        {"first_at": F.min, "last_at": F.max, **sum_measures},
    )


def operator_sessions(activity: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each operator's time slots, splitting on gaps longer than `gap_minutes`.

    The window processes one row per slot, regardless of how many movements an operator posts.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_micros = epoch_micros("first_at") - F.lag(epoch_micros("last_at")).over(
        user_window
    )
    session_id = F.count_if(F.col("pause") > gap_minutes * MICROS_PER_MINUTE).over(
        user_window
    )
    return (
        activity.withColumn("pause", gap_micros)
        .withColumn("session", session_id)
        .groupBy("user_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[
                F.sum(name).alias(name)
                for name in ("movement_count", "qty_shipped", "adjustments")
            ],
        )
        .drop("session")
    )


def stream_operator_sessions(changes: DataFrame, gap_minutes: int = 30) -> View:
    """Build a view of operator sessions that includes open sessions and accepts any late data.

    Spark's session windows support this only by rewriting all sessions in every micro-batch. This
    view recomputes only the sessions that overlap or are adjacent to a changed slot.
    """

    def get_refresh_scope(
        changed_df: DataFrame, lookup_sessions: Lookup
    ) -> tuple[DataFrame, DataFrame]:
        first_slot = _time_slot("first_at", gap_minutes)
        last_slot = _time_slot("last_at", gap_minutes)
        changed_slots = changed_df.select("user_id", "slot")
        affected_sessions = (
            lookup_sessions(changed_slots.select("user_id").distinct())
            .withColumn("slot", F.explode(F.sequence(first_slot - 1, last_slot + 1)))
            .join(changed_slots, changed_slots.columns, "left_semi")
            .select("user_id", "first_at", "last_at")
            .distinct()
        )
        fact_keys = changed_slots.union(
            affected_sessions.select(
                "user_id", F.explode(F.sequence(first_slot, last_slot))
            )
        )
        return fact_keys, affected_sessions.drop("last_at").union(
            changed_df.select("user_id", "first_at")
        )

    return View(
        facts=operator_activity(changes, gap_minutes),
        build=lambda activity: operator_sessions(activity, gap_minutes),
        key=["user_id", "first_at"],
        scope=get_refresh_scope,
    )


def run_stream_on_hand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally maintain a stock table so that dashboards need not aggregate the ledger."""
    job = StreamJob(spark, source, target, progress, trigger)
    stock_view = stream_on_hand(
        job.read("movement_changes"), read_masters(spark, source)
    )
    return job.maintain("stock", stock_view, buckets)


def run_stream_velocity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
    size_minutes: int = 60,
    slide_minutes: int | None = None,
) -> DataFrame:
    """Maintain shipping velocity per warehouse and SKU, in hourly windows by default."""
    job = StreamJob(spark, source, target, progress, trigger)
    masters = read_masters(spark, source)
    velocity_view = stream_velocity(
        job.read("movement_changes"), masters, size_minutes, slide_minutes
    )
    return job.maintain("velocity", velocity_view)


def run_stream_sliding_velocity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain shipping velocity over 24-hour windows that slide every six hours."""
    window_options = {"size_minutes": 24 * 60, "slide_minutes": 6 * 60}
    return run_stream_velocity(
        spark, source, target, progress, trigger, **window_options
    )


def run_stream_top_movers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
    top_n: int = 10,
) -> DataFrame:
    """Maintain a daily ranking of the most-shipped SKUs for each warehouse."""
    job = StreamJob(spark, source, target, progress, trigger)
    ranking_view = stream_top_movers(
        job.read("movement_changes"), read_masters(spark, source), top_n
    )
    return job.maintain("top_movers", ranking_view)


def run_stream_operator_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain operator work sessions. A late-arriving movement may merge two sessions."""
    job = StreamJob(spark, source, target, progress, trigger)
    sessions_view = stream_operator_sessions(job.read("movement_changes"), gap_minutes)
    return job.maintain("sessions", sessions_view)
