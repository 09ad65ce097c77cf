"""Stock history for each warehouse-SKU pair, at movement and daily granularity.

Movements are ordered chronologically, with null timestamps first and id as the tiebreaker.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.grading import needs_reorder, severity
from stockflow.functions.movements import happened_before, has_movement_type, units_out
from stockflow.functions.times import (
    MICROS_PER_DAY,
    to_utc_date,
    epoch_micros,
    timestamp_literal,
)
from stockflow.operators.running import (
    Measure,
    Ordering,
    partition_max,
    previous_non_null,
    running,
    total,
)
from stockflow.periods import EXPORT_DATE, LEDGER_START_DATE, days_before
from stockflow.plans.stock import bin_totals
from stockflow.schemas import PAIR_KEY
from stockflow.session import materialize, new_temp_path
from stockflow.sinks.keyed_table import KeyedTable
from stockflow.sources.masters import MasterTables, read_export

ORDER_COLUMNS = ["created_at", "id"]


def _materialize_lines(
    movements: DataFrame, masters: MasterTables, *extra_cols: str
) -> DataFrame:
    """Materialize the joined rows, since `Ordering` rereads them for sampling and carry-over."""
    return materialize(
        masters.attach(movements).select(*PAIR_KEY, *ORDER_COLUMNS, "qty", *extra_cols)
    )


def _build_stock_card(
    lines: DataFrame, ordering: Ordering, **extra_measures: Measure
) -> DataFrame:
    """Add the line number, running balance and `opening` balance to each line."""
    card = ordering.running(
        lines, line_no=total(F.lit(1)), balance=total(F.col("qty")), **extra_measures
    )
    return card.withColumn(
        "opening", F.when(F.col("line_no") > 1, F.col("balance") - F.col("qty"))
    )


def stock_card(movements: DataFrame, masters: MasterTables) -> DataFrame:
    """Return the running balance after each movement, per warehouse and SKU."""
    lines = _materialize_lines(movements, masters)
    return _build_stock_card(lines, Ordering(lines, PAIR_KEY, ORDER_COLUMNS)).select(
        F.col("id").alias("movement_id"),
        *PAIR_KEY,
        "line_no",
        "created_at",
        "qty",
        "balance",
    )


def alert_transitions(movements: DataFrame, masters: MasterTables) -> DataFrame:
    """Return movements where a balance crossed the current reorder point in either direction."""
    lines = _materialize_lines(movements, masters, "min_stock")
    is_low = needs_reorder("balance")
    was_low = F.coalesce(needs_reorder("opening"), F.lit(False))
    return (
        _build_stock_card(
            lines,
            Ordering(lines, PAIR_KEY, ORDER_COLUMNS),
            min_stock=partition_max(F.col("min_stock")),
        )
        .filter(is_low != was_low)
        .select(
            F.col("id").alias("movement_id"),
            *PAIR_KEY,
            F.when(is_low, "raised").otherwise("cleared").alias("transition"),
            F.col("balance").alias("on_hand"),
            "min_stock",
            severity("balance").alias("severity"),
            F.col("created_at").alias("crossed_at"),
        )
    )


def stockout_episodes(movements: DataFrame, masters: MasterTables) -> DataFrame:
    """Return one row for each continuous period in which a warehouse-SKU pair was out of stock.

    An episode ends with the movement that restocks the pair. Episodes that start and end on the
    same day are flagged, since a nightly report would miss them.
    """
    lines = _materialize_lines(movements, masters)
    ordering = Ordering(lines, PAIR_KEY, ORDER_COLUMNS)
    is_stockout = F.col("balance") <= 0
    was_stockout = F.coalesce(F.col("opening") <= 0, F.lit(False))
    start_id = F.when(~was_stockout, F.col("id"))
    episode_rows = ordering.running(
        _build_stock_card(lines, ordering).filter(is_stockout | was_stockout),
        started_by=previous_non_null(start_id),
    )
    episodes = episode_rows.groupBy(
        F.coalesce(start_id, "started_by").alias("start_id"), *PAIR_KEY
    ).agg(
        F.max(F.when(~was_stockout, F.col("created_at"))).alias("started_at"),
        F.max(F.when(~is_stockout, F.col("id"))).alias("end_id"),
        F.max(F.when(~is_stockout, F.col("created_at"))).alias("ended_at"),
        F.min("balance").alias("lowest_balance"),
    )
    is_same_day = to_utc_date("started_at") == to_utc_date("ended_at")
    return episodes.withColumns(
        {
            "duration_micros": epoch_micros("ended_at") - epoch_micros("started_at"),
            "missed_by_nightly": F.coalesce(is_same_day, F.lit(False)),
        }
    )


def daily_stock(
    movements: DataFrame, masters: MasterTables, start: dt.date, end: dt.date
) -> DataFrame:
    """Return daily closing balances per pair in [`start`, `end`), forward-filling inactive days.

    Movements with a null timestamp or one before `start` are assigned to the first day. A pair has
    no rows before its first movement.
    """
    effective_date = F.greatest(to_utc_date("created_at"), F.lit(start))
    active_days = (
        masters.attach(movements.filter(happened_before(end)))
        .groupBy(*PAIR_KEY, effective_date.alias("day"))
        .agg(F.sum("qty").alias("qty"))
    )
    # Each window partition has at most one row per day, regardless of movement volume.
    day_window = Window.partitionBy(PAIR_KEY).orderBy("day")
    next_active_day = F.coalesce(F.lead("day").over(day_window), F.lit(end))
    balance_intervals = active_days.withColumns(
        {
            "closing_qty": F.sum("qty").over(
                day_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "days": F.datediff(next_active_day, "day"),
        }
    )
    return balance_intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    ).select(
        F.date_add("day", "offset").alias("stock_date"),
        *PAIR_KEY,
        F.when(F.col("offset") == 0, F.col("qty")).otherwise(0).alias("net_qty"),
        "closing_qty",
    )


def stock_age(movements: DataFrame, masters: MasterTables, as_of: dt.date) -> DataFrame:
    """Return the remaining quantity and age of each receipt still in stock, assuming FIFO."""
    receipts = _materialize_lines(movements.filter(F.col("qty") > 0), masters)
    # Issues have null timestamps and ids, so they sort before all receipts. The running total
    # then turns positive at the oldest receipt that is not fully consumed.
    issues = masters.attach(bin_totals(movements.filter(F.col("qty") < 0))).select(
        *PAIR_KEY, "qty"
    )
    fifo_balances = Ordering(receipts, PAIR_KEY, ORDER_COLUMNS).running(
        receipts.unionByName(issues, allowMissingColumns=True), left=total(F.col("qty"))
    )
    return fifo_balances.filter(F.col("left") > 0).select(
        F.col("id").alias("movement_id"),
        *PAIR_KEY,
        F.col("created_at").alias("received_at"),
        F.col("qty").cast("int").alias("received_qty"),
        F.least("qty", "left").alias("remaining_qty"),
        F.datediff(F.lit(as_of), to_utc_date("created_at")).alias("age_days"),
    )


def inventory_turnover(
    movements: DataFrame, masters: MasterTables, start: dt.date, end: dt.date
) -> DataFrame:
    """Compute time-weighted mean stock, availability and turnover per pair in [`start`, `end`)."""
    period_micros = (end - start).days * MICROS_PER_DAY
    effective_at = F.greatest("created_at", timestamp_literal(start))
    is_shipment = has_movement_type("out") & (
        F.col("created_at") >= timestamp_literal(start)
    )
    lines = masters.attach(movements.filter(happened_before(end))).select(
        *PAIR_KEY,
        (epoch_micros(effective_at) - epoch_micros(timestamp_literal(start))).alias(
            "elapsed"
        ),
        "id",
        "qty",
        F.when(is_shipment, units_out()).otherwise(0).alias("shipped"),
    )
    card = running(lines, PAIR_KEY, ["elapsed", "id"], balance=total(F.col("qty")))

    def time_weighted_avg(level_after: Column, level_before: Column) -> Column:
        # Weight each delta by the time left in the period. Use decimals so deltas cancel exactly.
        delta = (level_after - level_before).cast("decimal(19,0)")
        remaining_micros = (period_micros - F.col("elapsed")).cast("decimal(18,0)")
        return F.sum(delta * remaining_micros).cast("double") / period_micros

    closing_qty = F.col("balance")
    opening_qty = F.col("balance") - F.col("qty")
    avg_stock = time_weighted_avg(
        F.greatest(closing_qty, F.lit(0)), F.greatest(opening_qty, F.lit(0))
    )
    in_stock_share = time_weighted_avg(
        (closing_qty > 0).cast("int"), (opening_qty > 0).cast("int")
    )
    return (
        card.groupBy(PAIR_KEY)
        .agg(
            avg_stock.alias("avg_stock"),
            in_stock_share.alias("in_stock_share"),
            F.sum("shipped").alias("qty_shipped"),
        )
        .withColumn("turnover", F.try_divide("qty_shipped", "avg_stock"))
    )


def run_stock_card(spark: SparkSession, source: str) -> DataFrame:
    """Build each pair's stock card, a line-by-line audit trail of its balance."""
    return stock_card(*read_export(spark, source))


def run_alert_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Report the history of when low-stock alerts were raised and cleared."""
    return alert_transitions(*read_export(spark, source))


def run_stockout_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Report the duration and lowest balance of each stockout, including intraday stockouts."""
    return stockout_episodes(*read_export(spark, source))


def run_daily_stock(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: dt.date = LEDGER_START_DATE,
    end: dt.date = EXPORT_DATE,
) -> DataFrame:
    """Overwrite the stored closing balances for a date range, leaving other dates unchanged."""
    daily_balances = daily_stock(*read_export(spark, source), start, end)
    target = target or new_temp_path(spark, "daily_stock")
    table = KeyedTable(
        spark, target, daily_balances.schema, ["stock_date", *PAIR_KEY], buckets=1
    )
    in_period = (F.col("stock_date") >= start) & (F.col("stock_date") < end)
    table.replace(daily_balances, within=in_period)
    return table.read().filter(in_period)


def run_stock_age(
    spark: SparkSession, source: str, as_of: dt.date = EXPORT_DATE
) -> DataFrame:
    """Report on-hand stock by receipt date to identify aging inventory."""
    return stock_age(*read_export(spark, source), as_of)


def run_inventory_turnover(
    spark: SparkSession, source: str, as_of: dt.date = EXPORT_DATE, days: int = 91
) -> DataFrame:
    """Report inventory turnover for the `days` before `as_of`, one quarter by default."""
    return inventory_turnover(
        *read_export(spark, source), days_before(as_of, days), as_of
    )
