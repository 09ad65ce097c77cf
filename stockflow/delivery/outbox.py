"""Outbox that sends stored alert changes from the executors and records each delivery outcome.

Changes are sent in short rounds, and each round's outcomes are persisted before the next begins.
Retries that are not yet due are persisted too, so tasks do not sleep through the backoff. Delivery
is at-least-once: an interruption or a lost task repeats the current round, so every request carries
an idempotency key that identifies the change.

The backlog is partitioned once into batches that each fill a round. A round reads only its own
batch and the changes still pending from earlier rounds, regardless of how many are queued or sent.
"""

import time
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType

from stockflow.delivery.http import Courier, Parcel
from stockflow.delivery.payloads import alert_json
from stockflow.delivery.receivers import REHEARSAL_URL, FlakyReceiver, courier_for
from stockflow.operators.changelog import TOMBSTONE
from stockflow.operators.running import running, total
from stockflow.plans.stock import ALERT_SCHEMA, low_stock_alerts, on_hand
from stockflow.schemas import INT, LONG, PAIR_KEY, TEXT, struct
from stockflow.session import Store, cached, new_temp_path, scratch
from stockflow.sinks.folders import claim_target
from stockflow.sinks.keyed_table import VERSION_COLUMN, KeyedTable
from stockflow.sources.masters import read_export

# Maximum number of concurrent requests; defaults to one per core.
LANES_SETTING = "spark.stockflow.deliveryLanes"

# A change is identified by its warehouse/SKU pair, the version that wrote it, and its log position.
# If a version has at most one change per pair, the version number is used as the position.
CHANGE_KEY_COLUMNS = ["alert_version", "position", *PAIR_KEY]
_ALERT_CHANGE_SCHEMA = struct(
    struct(alert_version=LONG, position=LONG, warehouse_code=TEXT, sku=TEXT),
    shortfall=LONG,
    severity=TEXT,
    payload=TEXT,
)
_FINAL_OUTCOME_SCHEMA = struct(
    _ALERT_CHANGE_SCHEMA,
    attempts=INT,
    last_status=INT,
    delivered=BooleanType(),
    error=TEXT,
)
FINAL_OUTCOME_COLUMNS = _FINAL_OUTCOME_SCHEMA.names
OUTCOMES_SCHEMA = struct(_FINAL_OUTCOME_SCHEMA, retry_at=DoubleType())
_PENDING_SCHEMA = struct(_ALERT_CHANGE_SCHEMA, attempts=INT, retry_at=DoubleType())

_POLL_SECONDS = 0.5


def deliver_alerts(pending: DataFrame, courier: Courier, num_lanes: int) -> DataFrame:
    """Send one round and return the attempted changes. Every action on the result resends them.

    `pending` holds each change's `attempts` so far and optional `retry_at`. At most `num_lanes`
    requests run concurrently. All changes for a pair are sent in order from one lane (partition).
    """
    schema = to_arrow_schema(OUTCOMES_SCHEMA)

    def build_request(row: dict) -> Parcel:
        pair = tuple(row[name] for name in PAIR_KEY)
        return Parcel(
            pair, row["payload"], row["key"], row["attempts"] or 0, row["retry_at"]
        )

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_rows = (row for batch in batches for row in batch.to_pylist())
        rows = list(islice(pending_rows, courier.round_alerts))
        for _ in batches:
            pass
        outcomes = courier.send_round(list(map(build_request, rows)))
        attempted = [
            rows[index] | outcome._asdict() for index, outcome in outcomes.items()
        ]
        yield pa.RecordBatch.from_pylist(attempted, schema)

    # Prioritize pairs that are not in backoff, then send changes round-robin across pairs.
    pair_window = Window.partitionBy(*PAIR_KEY)
    backoff_until = F.max("retry_at").over(pair_window)
    priority_columns = {
        "due": F.greatest(backoff_until, F.lit(courier.transport.now())),
        "turn": F.row_number().over(pair_window.orderBy(*CHANGE_KEY_COLUMNS)),
    }
    return (
        pending.repartition(num_lanes, *PAIR_KEY)
        .withColumns(
            priority_columns
            | {"key": F.sha2(F.concat_ws(":", "position", "payload"), 256)}
        )
        .sortWithinPartitions(*priority_columns, *CHANGE_KEY_COLUMNS)
        .mapInArrow(send_partition, OUTCOMES_SCHEMA)
    )


def delivery_errors(outcomes: DataFrame) -> DataFrame:
    """Return failed alerts with no retry scheduled, including the error and the payload to resend."""
    return outcomes.where(~F.col("delivered") & F.col("retry_at").isNull())


def _with_change_key(entries: DataFrame) -> DataFrame:
    position_column = "position" if "position" in entries.columns else VERSION_COLUMN
    return entries.withColumns(
        {"alert_version": F.col(VERSION_COLUMN), "position": F.col(position_column)}
    )


def _get_pending_changes(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return changes that have no final outcome, with their latest `attempts` and `retry_at`."""
    retry_state = F.struct("attempts", "retry_at")
    joined = changes.join(
        outcomes.select(*CHANGE_KEY_COLUMNS, retry_state.alias("outcome")),
        CHANGE_KEY_COLUMNS,
        "left",
    )
    current = joined.withColumn("state", F.coalesce("outcome", retry_state))
    return current.select(*_ALERT_CHANGE_SCHEMA.names, "state.*").where(
        "attempts IS NULL OR retry_at >= 0"
    )


def _get_pending_count_and_due_time(pending: DataFrame) -> tuple[int, float | None]:
    """Return the number of pending changes and the earliest time one can be sent, if any."""
    due_time = F.coalesce(F.max("retry_at"), F.lit(0))
    pair_stats = pending.groupBy(PAIR_KEY).agg(
        F.count("*").alias("count"), due_time.alias("due")
    )
    count, earliest_due_time = pair_stats.agg(F.sum("count"), F.min("due")).first()
    return count or 0, earliest_due_time


class _DeliveryQueue:
    """Deduplicated pending changes in priority order, stored in batches of up to `share` per lane."""

    def __init__(self, pending: DataFrame, num_lanes: int, share: int, store: Store):
        pair_window = Window.partitionBy(*PAIR_KEY)
        priority_columns = {
            "held_until": F.max("retry_at").over(pair_window),
            "turn": F.row_number().over(pair_window.orderBy(*CHANGE_KEY_COLUMNS)),
        }
        df = pending.repartition(*PAIR_KEY).distinct().withColumns(priority_columns)
        with cached(
            df.withColumn("lane", F.pmod(F.hash(*PAIR_KEY), F.lit(num_lanes)))
        ) as df:
            lane_sizes = [size for _, size in df.groupBy("lane").count().collect()]
            self._sizes = [
                sum(min(size - start, share) for size in lane_sizes if size > start)
                for start in range(0, max(lane_sizes, default=0), share)
            ]
            batch_index = F.lit(0)
            if len(self._sizes) > 1:
                df = running(
                    df,
                    ["lane"],
                    [*priority_columns, *CHANGE_KEY_COLUMNS],
                    place=total(F.lit(1)),
                )
                batch_index = F.expr(f"(place - 1) div {share}")
            self._rows = store(
                df.select(*_PENDING_SCHEMA.names, batch_index.alias("portion")),
                "portion",
            )
        self._taken = 0

    def __len__(self) -> int:
        """Return the number of remaining batches."""
        return len(self._sizes) - self._taken

    def take(self) -> tuple[DataFrame, int]:
        """Dequeue the next batch and return it with its row count."""
        batch_index, self._taken = self._taken, self._taken + 1
        return (
            self._rows.where(F.col("portion") == batch_index).drop("portion"),
            self._sizes[batch_index],
        )

    def rest(self) -> DataFrame:
        """Return the changes that are still queued."""
        return self._rows.where(F.col("portion") >= self._taken).drop("portion")


class Outbox:
    """Delivers alert changes and maintains the `outcomes` and `errors` tables in `<target>/delivery`.

    A dry run writes to `<target>/rehearsal` instead, so it never affects real delivery state.
    """

    def __init__(self, spark: SparkSession, target: str, courier: Courier):
        self.name = "rehearsal" if courier.base_url == REHEARSAL_URL else "delivery"
        path = f"{target}/{self.name}"
        self._courier = courier
        self._lanes = int(
            spark.conf.get(LANES_SETTING, str(spark.sparkContext.defaultParallelism))
        )
        # These tables are only looked up by version range, so they need no bucketing.
        self.outcomes = KeyedTable(
            spark, f"{path}/outcomes", OUTCOMES_SCHEMA, CHANGE_KEY_COLUMNS, buckets=1
        )
        self.errors = KeyedTable(
            spark, f"{path}/errors", OUTCOMES_SCHEMA, CHANGE_KEY_COLUMNS, buckets=1
        )
        self._backlog = KeyedTable(
            spark,
            f"{path}/backlog",
            _ALERT_CHANGE_SCHEMA,
            CHANGE_KEY_COLUMNS,
            buckets=1,
        )

    def deliver(
        self,
        entries: DataFrame,
        retry_failed: bool = False,
        has_new_data: Callable[[], bool] = lambda: False,
    ) -> None:
        """Send the upserts in an alert changelog, skipping those that already have a final outcome.

        With `retry_failed`, failed deliveries are reset and retried, e.g. after an outage. When new
        data arrives, pending changes are saved to the backlog and sent with it on the next call.
        """
        upserts = _with_change_key(entries.where(~F.col(TOMBSTONE))).withColumn(
            "payload", alert_json()
        )
        changes = upserts.select(_ALERT_CHANGE_SCHEMA.names).union(self._backlog.read())
        self._record_errors()
        with cached(changes.select(CHANGE_KEY_COLUMNS)) as change_keys, scratch(
            self.outcomes.spark
        ) as store:
            if retry_failed:
                reset_columns = {"attempts": F.lit(0), "retry_at": F.lit(0)}
                self.outcomes.upsert(
                    self.errors.lookup(change_keys).withColumns(reset_columns)
                )
            start_time = time.monotonic()
            pending = _get_pending_changes(
                changes.to(_PENDING_SCHEMA), self.outcomes.lookup(change_keys)
            )
            queue = _DeliveryQueue(
                pending, self._lanes, self._courier.round_alerts, store
            )
            # New data forces a queue rebuild, so send for at least as long as the build took.
            earliest_yield_time = 2 * time.monotonic() - start_time

            def should_yield() -> bool:
                return (
                    not queue or time.monotonic() >= earliest_yield_time
                ) and has_new_data()

            self._send(queue, should_yield, store)

    def resend_failed(self, changelog: DataFrame) -> None:
        """Resend the changes in the `errors` table, skipping any superseded by a later change."""
        self._record_errors()
        failed_keys = self.errors.read().select(CHANGE_KEY_COLUMNS)
        min_version = failed_keys.agg(F.min("alert_version")).first()[0]
        candidates = _with_change_key(
            changelog.where(F.col(VERSION_COLUMN) >= min_version)
        ).join(failed_keys, PAIR_KEY, "left_semi")
        latest = candidates.groupBy(PAIR_KEY).agg(
            F.max_by(F.struct("*"), F.struct(*CHANGE_KEY_COLUMNS)).alias("entry")
        )
        self.deliver(
            latest.select("entry.*").join(failed_keys, CHANGE_KEY_COLUMNS, "left_semi"),
            retry_failed=True,
        )

    def _send(
        self, queue: _DeliveryQueue, has_new_data: Callable[[], bool], store: Store
    ) -> None:
        """Send rounds until nothing is pending or new data arrives; save the rest to the backlog."""
        empty_df = self.outcomes.read(-1).select(_PENDING_SCHEMA.names)
        pending = empty_df
        pending_count = 0
        due_time = None
        while queue or pending_count:
            if queue and (
                not pending_count or due_time > self._courier.transport.now()
            ):
                batch, batch_size = queue.take()
                pending = batch.union(pending)
                pending_count = pending_count + batch_size
            elif not self._wait_until(due_time, has_new_data):
                break
            # Defer compaction of old outcomes so that it does not delay queued alerts.
            with self.outcomes.without_merges() if queue else nullcontext():
                version = self.outcomes.upsert(
                    deliver_alerts(pending, self._courier, self._lanes)
                )
            self._record_errors()
            outcomes = self.outcomes.changelog(version, version)
            if outcomes.where(F.col("retry_at").isNull()).count() == pending_count:
                pending, pending_count = empty_df, 0
            else:
                pending = store(_get_pending_changes(pending, outcomes))
                pending_count, due_time = _get_pending_count_and_due_time(pending)
            if has_new_data():
                break
        if queue or pending_count or not self._backlog.read().isEmpty():
            self._backlog.replace(
                pending.union(queue.rest()).select(_ALERT_CHANGE_SCHEMA.names)
            )

    def _wait_until(self, due_time: float, has_new_data: Callable[[], bool]) -> bool:
        """Wait until `due_time` and return True, or return False if new data arrives first."""
        clock = self._courier.transport
        while clock.now() < due_time:
            if has_new_data():
                return False
            clock.wait(_POLL_SECONDS)
        return True

    def _record_errors(self) -> None:
        """Derive errors from the stored outcomes, so a crash between the two writes loses none."""
        for version in range(self.errors.version + 1, self.outcomes.version + 1):
            outcomes = self.outcomes.changelog(version, version).select(
                OUTCOMES_SCHEMA.names
            )
            completed_keys = outcomes.where(F.col("retry_at").isNull()).select(
                CHANGE_KEY_COLUMNS
            )
            self.errors.replace(delivery_errors(outcomes), version, completed_keys)


def run_deliver_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    endpoint: str | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Send the active alerts to purchasing over HTTP and return the outcome of each request.

    A rerun on the same target sends only alerts that are new, changed or pending from an interrupted
    run, plus failed ones if `retry_failed` is set. A target owned by a streaming job is rejected.
    Without an `endpoint`, this is a dry run against a mock receiver that fails some requests on
    purpose.
    """
    target = target or new_temp_path(spark, "deliveries")
    claim_target(spark, target, "deliver_alerts")
    outbox = Outbox(spark, target, courier_for(endpoint, FlakyReceiver()))
    alerts = KeyedTable(spark, f"{target}/alerts", ALERT_SCHEMA, PAIR_KEY)
    alerts.replace(low_stock_alerts(on_hand(*read_export(spark, source))))

    active_alerts = alerts.live_entries()
    outbox.deliver(active_alerts, retry_failed)
    final_outcomes = outbox.outcomes.read().join(
        _with_change_key(active_alerts), CHANGE_KEY_COLUMNS, "left_semi"
    )
    return final_outcomes.select(FINAL_OUTCOME_COLUMNS).drop(
        "alert_version", "position", "payload"
    )
