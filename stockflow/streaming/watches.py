"""Monitor the append-only stream for individual movements that need review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import (
    LARGE_ADJUSTMENT_THRESHOLD,
    is_large_adjustment,
    has_movement_type,
    units_out,
)
from stockflow.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_div,
)
from stockflow.operators.joins import salt_join_inputs
from stockflow.plans.counts import discrepancy_watch
from stockflow.plans.transfers import is_transfer_leg
from stockflow.schemas import BIN_KEY
from stockflow.sinks.batch_log import BATCH_COLUMN, BatchLog
from stockflow.sources.masters import MasterTables, read_masters
from stockflow.streaming.facts import Facts
from stockflow.streaming.job import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    StreamJob,
    View,
    group_scope,
)
from stockflow.streaming.repeats import POSITION_COLUMN, SeenPositions, new_movements

TRANSFER_LINE_KEY = ["reference_no", "product_id"]


def stream_discrepancies(
    changes: DataFrame,
    masters: MasterTables,
    threshold: int = LARGE_ADJUSTMENT_THRESHOLD,
) -> View:
    """Build a deduplicated view of large count adjustments, ignoring later changes to them."""
    columns = ["id", *BIN_KEY, "type", "qty", "reference_no", "note", "created_at"]
    adjustments = new_movements(
        changes.filter(is_large_adjustment(threshold)), *columns
    )
    return View(
        facts=Facts(adjustments.withColumnRenamed("__seq", "seq"), ["seq"]),
        build=lambda facts: discrepancy_watch(facts, masters, threshold, keep=["seq"]),
        key=["seq"],
        scope=group_scope("seq"),
    )


def late_movements(changes: DataFrame, grace_minutes: int = 10) -> DataFrame:
    """Return inserts published more than `grace_minutes` after event time, with delay and cause.

    The cause is 'backdated' if the source commit also exceeded the grace period, 'unknown' if the
    commit time is missing, and 'feed' otherwise.
    """
    deadline = epoch_micros("created_at") + grace_minutes * MICROS_PER_MINUTE
    late_inserts = changes.filter(
        (F.col("__op") == "c") & (epoch_micros("rowtime") > deadline)
    )
    cause = (
        F.when(F.col("__source_ts_ms").isNull(), "unknown")
        .when(F.col("__source_ts_ms") > floor_div(deadline, 1000), "backdated")
        .otherwise("feed")
    )
    return late_inserts.select(
        F.col("__seq").alias("seq"),
        F.col("id").alias("movement_id"),
        "user_id",
        (epoch_micros("rowtime") - epoch_micros("created_at")).alias("late_micros"),
        cause.alias("cause"),
    )


def transfer_legs(changes: DataFrame) -> DataFrame:
    """Return transfer dispatches and receipts with a non-null `created_at`."""
    legs = changes.filter(is_transfer_leg() & F.col("created_at").isNotNull())
    return new_movements(legs, *TRANSFER_LINE_KEY, "type", "qty", "created_at")


def transfer_arrivals(legs: DataFrame, within_hours: int) -> DataFrame:
    """Left join each dispatch to all receipts in the following `within_hours` hours.

    The range join uses time buckets of that length, so only adjacent buckets are compared even if
    a reference number is reused for years. Skewed buckets are salted across tasks. `last_seq` is a
    non-null key column: the receipt's sequence number, or the dispatch's if it is unmatched.
    """
    window_micros = within_hours * MICROS_PER_HOUR
    time_bucket = floor_div(epoch_micros("created_at"), window_micros)
    dispatches = legs.filter(has_movement_type("out")).select(
        *TRANSFER_LINE_KEY,
        time_bucket.alias("slot"),
        F.col("__seq").alias("dispatch_seq"),
        F.col("created_at").alias("sent_at"),
        units_out().alias("qty_sent"),
    )
    receipts = legs.filter(has_movement_type("in")).select(
        *TRANSFER_LINE_KEY,
        F.explode(F.array(time_bucket, time_bucket - 1)).alias("slot"),
        F.col("__seq").alias("receipt_seq"),
        F.col("created_at").alias("received_at"),
        F.col("qty").cast("long").alias("qty_received"),
    )
    join_keys = [*TRANSFER_LINE_KEY, "slot"]
    dispatches, receipts = salt_join_inputs(
        dispatches, receipts, join_keys, "dispatch_seq"
    )
    join_conditions = [
        F.col(f"sent.{key}") == F.col(f"received.{key}") for key in (*join_keys, "tile")
    ]
    join_conditions.append(
        (epoch_micros("received_at") - epoch_micros("sent_at")).between(
            0, window_micros
        )
    )
    return (
        dispatches.alias("sent")
        .join(receipts.alias("received"), join_conditions, "left")
        .select(
            "dispatch_seq",
            "receipt_seq",
            *[f"sent.{key}" for key in TRANSFER_LINE_KEY],
            "sent_at",
            "received_at",
            "qty_sent",
            "qty_received",
            F.coalesce("receipt_seq", "dispatch_seq").alias("last_seq"),
        )
    )


def run_stream_discrepancies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    threshold: int = LARGE_ADJUSTMENT_THRESHOLD,
) -> DataFrame:
    """Report large count adjustments on arrival, while the counting staff are still on site."""
    job = StreamJob(spark, source, target, progress, pace)
    masters = read_masters(spark, source)
    view = stream_discrepancies(job.read("movement_changes"), masters, threshold)
    return job.maintain("discrepancies", view)


def run_stream_late_movements(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    grace_minutes: int = 10,
) -> DataFrame:
    """Report late-arriving movements, distinguishing backdated entries from feed delays."""
    job = StreamJob(spark, source, target, progress, pace)
    late_inserts = late_movements(job.read("movement_changes"), grace_minutes)
    seen_positions = SeenPositions(spark, f"{job.target}/late_positions")
    report = BatchLog(spark, f"{job.target}/late_movements", late_inserts.schema)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with seen_positions.first_arrivals(
            batch_df.withColumn(POSITION_COLUMN, F.col("seq")), version
        ) as new_records:
            report.append(new_records, version)

    job.each_batch(
        "late_movements", late_inserts, process_batch, [seen_positions.table, report]
    )
    job.wait()
    return report.read().drop(BATCH_COLUMN)


def run_stream_transfer_arrivals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    within_hours: int = 168,
) -> DataFrame:
    """Track whether warehouse transfers are received within `within_hours` (default: one week)."""
    job = StreamJob(spark, source, target, progress, pace)
    view = View(
        facts=Facts(
            transfer_legs(job.read("movement_changes")), [*TRANSFER_LINE_KEY, "__seq"]
        ),
        build=lambda legs: transfer_arrivals(legs, within_hours),
        key=[*TRANSFER_LINE_KEY, "dispatch_seq", "last_seq"],
        scope=group_scope(*TRANSFER_LINE_KEY),
    )
    return job.maintain("arrivals", view).drop("last_seq")
