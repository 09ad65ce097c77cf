"""Velocity and discrepancy views over master data that changes while the stream runs.

Both views key their facts by bin and product ID, even if the master records do not exist yet. A
movement with a late-arriving product therefore appears as soon as that product arrives.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.cdc.masters import PLACEMENT, MasterReplicas
from stockflow.cdc.replica import Replica, ReplicaIndex
from stockflow.functions.movements import (
    LARGE_ADJUSTMENT_THRESHOLD,
    is_large_adjustment,
)
from stockflow.operators.changelog import TOMBSTONE, union_all
from stockflow.plans.counts import discrepancy_watch
from stockflow.plans.ledger import RECENT_COLUMNS, velocity
from stockflow.schemas import BIN_KEY, LONG, PAIR_KEY, TEXT, TIME, TOPIC_PREFIX, struct
from stockflow.session import cached, run_concurrently
from stockflow.sinks.keyed_table import KeyedTable
from stockflow.sources.tables import inline_table
from stockflow.streaming.aggregates import shipments_per_pane
from stockflow.streaming.facts import StoredFacts
from stockflow.streaming.inventory import read_change_feed, split_by_table
from stockflow.streaming.job import DEFAULT_TRIGGER, TriggerConfig, StreamJob
from stockflow.streaming.ledger import RecentMovements
from stockflow.streaming.messages import consume_records, read_records

_LEDGER_TABLE = "stock_movements"
_ALL_VIEWS_SCHEMA = struct(
    view_name=TEXT,
    movement_id=LONG,
    event_at=TIME,
    warehouse_code=TEXT,
    sku=TEXT,
    qty=LONG,
    movement_count=LONG,
)


class LiveVelocity:
    """Maintains units shipped per window, warehouse and SKU at `path`, using current master data.

    Each shipment is counted as originally published. Later corrections are ignored.
    """

    def __init__(
        self, spark: SparkSession, path: str, masters: MasterReplicas, minutes: int = 60
    ):
        self._masters = masters
        self._minutes = minutes
        panes = shipments_per_pane(inline_table(spark, "movement_changes", []), minutes)
        pane_key = ["product_id", "time", "location_id"]
        self._panes = StoredFacts(spark, path, panes._replace(key=pane_key))
        self._shape = velocity(
            self._panes.table.read(-1), masters.at(-1), minutes
        ).schema
        result_key = ["window_start", *PAIR_KEY]
        sort_cols = ["sku", "window_start", "warehouse_code"]
        self._results = KeyedTable(
            spark, path, self._shape, result_key, buckets=1, order_by=sort_cols
        )
        self.tables = [*self._panes.tables, self._results]

    def update(self, movement_changes: DataFrame, version: int) -> None:
        """Refresh the view for a batch that has already been applied to the master replicas."""
        masters, panes = self._masters, self._panes.table
        self._panes.add(
            shipments_per_pane(movement_changes, self._minutes).rows, version
        )
        if version == 0:
            self._results.upsert(
                velocity(panes.read(0), masters.at(0), self._minutes), 0
            )
            return
        changes = [
            panes.changelog(version, version),
            masters.under_changes(panes, version),
        ]
        with cached(
            union_all(changes).select("product_id", "time").distinct()
        ) as changed_keys:
            skus = masters.skus_of(changed_keys.select("product_id"), version)
            with cached(
                changed_keys.join(skus, "product_id").select("sku", "time").distinct()
            ) as result_keys:
                products = masters.products_with(result_keys, version)
                fact_keys = result_keys.join(products, "sku").select(
                    F.col("id").alias("product_id"), "time"
                )
                facts = panes.lookup(fact_keys, version)
                recomputed = velocity(
                    facts, masters.around(facts, version, products), self._minutes
                )
                self._results.replace(
                    recomputed, version, within=result_keys.toDF("sku", "window_start")
                )

    def read(self) -> DataFrame:
        """Return the stored velocity rows."""
        return self._results.read().select(self._shape.names)


class LiveDiscrepancies:
    """Maintains a table at `path` with the large count adjustments currently in a ledger replica."""

    def __init__(
        self,
        ledger: Replica,
        path: str,
        masters: MasterReplicas,
        threshold: int = LARGE_ADJUSTMENT_THRESHOLD,
    ):
        self._masters = masters
        self._watch = partial(discrepancy_watch, threshold=threshold)
        self._large = ReplicaIndex(
            ledger, f"{path}_facts", BIN_KEY, where=is_large_adjustment(threshold)
        )
        schema = self._watch(ledger.live(-1), masters.at(-1)).schema
        self._results = KeyedTable(
            ledger.table.spark, path, schema, ["movement_id"], buckets=1
        )
        self.tables = [self._large.table, self._results]

    def update(self, movement_changes: DataFrame, version: int) -> None:
        """Refresh the view for a batch already applied to the ledger and master replicas."""
        masters = self._masters
        adjustments = self._large.table
        self._large.follow(version)
        if version == 0:
            self._results.upsert(self._watch(adjustments.read(0), masters.at(0)), 0)
            return
        affected_by_masters = masters.under_changes(
            adjustments, version, PLACEMENT | {"products": ["sku", "name"]}
        )
        with cached(
            union_all([adjustments.changelog(version, version), affected_by_masters])
        ) as affected:
            active = affected.filter(~F.col(TOMBSTONE).eqNullSafe(True)).dropDuplicates(
                ["id"]
            )
            recomputed = self._watch(active, masters.around(affected, version))
            self._results.replace(
                recomputed, version, within=affected.select("id").toDF("movement_id")
            )

    def read(self) -> DataFrame:
        """Return the stored discrepancies."""
        return self._results.read()


class LiveViews:
    """Coordinates updates to a set of views and their shared replicas."""

    def __init__(
        self,
        masters: MasterReplicas,
        ledger: Replica | None,
        views: Sequence[LiveVelocity | LiveDiscrepancies | RecentMovements],
    ):
        self._masters = masters
        self._ledgers = [ledger] if ledger else []
        self._views = views
        self.tables = masters.tables + [ledger.table for ledger in self._ledgers]
        self.tables += [table for view in views for table in view.tables]

    def apply(self, changes: Mapping[str, DataFrame], version: int) -> None:
        """Apply a batch of flattened CDC events, keyed by source table, to replicas and views."""
        spark = self.tables[0].spark
        movements = changes[_LEDGER_TABLE]
        ledger_updates = [
            partial(ledger.apply, movements, version) for ledger in self._ledgers
        ]
        run_concurrently(
            spark, *ledger_updates, *self._masters.updates(changes, version)
        )
        run_concurrently(
            spark, *[partial(view.update, movements, version) for view in self._views]
        )

    def follow_changes(self, job: StreamJob) -> None:
        """Consume the job's four flattened CDC tables until the job terminates."""

        def process_batch(batch_df: DataFrame, version: int) -> None:
            with cached(batch_df):
                self.apply(split_by_table(batch_df), version)

        job.each_batch("views", read_change_feed(job), process_batch, self.tables)
        job.wait()


def _open_replicas(job: StreamJob) -> tuple[MasterReplicas, Replica]:
    path = f"{job.target}/replicas"
    ledger = Replica(
        job.spark, f"{path}/{_LEDGER_TABLE}", _LEDGER_TABLE, [*RECENT_COLUMNS, "note"]
    )
    return MasterReplicas(job.spark, path), ledger


def run_live_velocity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    size_minutes: int = 60,
) -> DataFrame:
    """Maintain hourly shipping velocity, including products and warehouses added after the export."""
    job = StreamJob(spark, source, target, progress, pace)
    masters, _ = _open_replicas(job)
    view = LiveVelocity(spark, f"{job.target}/velocity", masters, size_minutes)
    LiveViews(masters, None, [view]).follow_changes(job)
    return view.read()


def run_live_discrepancies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    threshold: int = LARGE_ADJUSTMENT_THRESHOLD,
) -> DataFrame:
    """Maintain large count adjustments, reflecting all changes to movements and master data."""
    job = StreamJob(spark, source, target, progress, pace)
    masters, ledger = _open_replicas(job)
    view = LiveDiscrepancies(ledger, f"{job.target}/discrepancies", masters, threshold)
    LiveViews(masters, ledger, [view]).follow_changes(job)
    return view.read()


def run_views_from_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    progress: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    registry: str | None = None,
    prefix: str = TOPIC_PREFIX,
    kafka: Mapping[str, str] | None = None,
) -> DataFrame:
    """Maintain recent movements, velocity and discrepancies from raw wire-format messages.

    Each view has its own table under `target`. Returns their union, labeled by `view_name`.
    """
    job = StreamJob(spark, source, target, progress, pace)
    masters, ledger = _open_replicas(job)
    recent_view = RecentMovements(ledger, f"{job.target}/recent")
    velocity_view = LiveVelocity(spark, f"{job.target}/velocity", masters)
    discrepancy_view = LiveDiscrepancies(ledger, f"{job.target}/discrepancies", masters)
    views = LiveViews(masters, ledger, [recent_view, velocity_view, discrepancy_view])
    records = read_records(job, kafka, prefix)
    consume_records(job, records, views.apply, views.tables, registry, prefix)
    job.wait()

    outputs = {
        "recent": (recent_view, {"id": "movement_id", "created_at": "event_at"}),
        "velocity": (velocity_view, {"window_start": "event_at", "qty_shipped": "qty"}),
        "discrepancy": (
            discrepancy_view,
            {"adjusted_at": "event_at", "adjustment_qty": "qty"},
        ),
    }
    return union_all(
        view.read()
        .withColumnsRenamed(renames)
        .withColumn("view_name", F.lit(name))
        .to(_ALL_VIEWS_SCHEMA)
        for name, (view, renames) in outputs.items()
    )
