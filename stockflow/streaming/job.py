"""Shared streaming job infrastructure: output paths, triggers and idempotent sinks."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.session import cached, default_settings, glob, is_local, new_temp_path
from stockflow.sinks.batch_log import BatchLog
from stockflow.sinks.folders import claim_target
from stockflow.sinks.keyed_table import KeyedTable
from stockflow.sources.tables import read_stream
from stockflow.streaming.facts import Facts, StoredFacts


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a stream.

    `every` is a trigger interval such as '5 seconds'. If unset, the stream processes all available
    data and stops. `max_files` limits the files per source in a micro-batch. Late rows are never
    dropped.
    """

    every: str | None = None
    max_files: int | None = None


DEFAULT_TRIGGER = TriggerConfig()

Lookup = Callable[[DataFrame], DataFrame]
Scope = Callable[[DataFrame, Lookup], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class View:
    """A materialized view, defined as a batch query over facts accumulated from a stream.

    `build` transforms facts into results with a unique `key`. Unlike a streaming query, it can
    rank, retract rows and salt skewed join keys. `scope` enables incremental refresh: given the
    changed facts and a lookup of the previous results, it returns key columns of the facts to
    reread and of the affected results. Those columns should be a prefix of the respective key.

    Views whose results are larger than their facts can set `build_in_ranges`. It takes all facts
    and their stored size in bytes, and range-partitions the results by key according to their size.
    """

    facts: Facts
    build: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    scope: Scope
    order_by: Sequence[str] = ()
    build_in_ranges: Callable[[DataFrame, int], DataFrame] | None = None


def group_scope(*group_cols: str) -> Scope:
    """Return the scope for a view in which each group's results depend only on its own facts."""

    def get_affected_keys(changes: DataFrame, _: Lookup) -> tuple[DataFrame, DataFrame]:
        affected_keys = changes.select(*group_cols).distinct()
        return affected_keys, affected_keys

    return get_affected_keys


class StreamJob:
    """Manages a job's streaming queries.

    `progress` is the checkpoint root, which defaults to a directory under `target`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        progress: str | None,
        pace: TriggerConfig,
    ):
        self.spark = spark
        self.source = source
        self.target = target or new_temp_path(spark, "stream")
        self.progress = progress or f"{self.target}/progress"
        self.pace = pace
        self._queries: list[StreamingQuery] = []
        self._upkeep = ThreadPoolExecutor(1)
        self._merges: list[Future] = []
        claim_target(spark, self.target, "stream")

    def read(self, table: str, no_default_limit: bool = False) -> DataFrame:
        """Stream a source table. With `no_default_limit`, only `max_files` limits a batch."""
        max_files = self.pace.max_files
        return read_stream(
            self.spark,
            self.source,
            table,
            max_files,
            no_default_limit and not max_files,
        )

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        tables: Sequence[KeyedTable | BatchLog] = (),
    ) -> None:
        """Pass each micro-batch and its ID to `process_batch`, which must be safe to replay.

        `tables` lists every table versioned by batch ID. Each must be consistent with the
        checkpoint. Their merges run in the background so that they do not block a batch.
        """
        for table in tables:
            self._check_progress(name, table)
            if isinstance(table, KeyedTable):
                table.start_merge = self._start_merge
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).queryName(
            f"{self.target}/{name}"
        )
        writer = writer.option("checkpointLocation", f"{self.progress}/{name}").trigger(
            **trigger
        )
        # A query captures its config at startup. Local mode does not need 200 shuffle partitions.
        local_conf = {
            "spark.sql.shuffle.partitions": self.spark.sparkContext.defaultParallelism
        }
        with default_settings(self.spark, local_conf if is_local(self.spark) else {}):
            self._queries.append(writer.start())
        # With availableNow, wait for the query to finish so that the next one sees its output.
        if not self.pace.every:
            self._await(self._queries[-1:])

    def maintain(self, name: str, view: View, num_buckets: int = 1) -> DataFrame:
        """Incrementally materialize `view` at `<target>/<name>` and return its rows."""
        path = f"{self.target}/{name}"
        fact_store = StoredFacts(self.spark, path, view.facts)
        facts = fact_store.table
        empty_result = view.build(fact_store.table.read(-1))
        results = KeyedTable(
            self.spark,
            path,
            empty_result.schema,
            view.key,
            num_buckets,
            order_by=view.order_by,
        )

        def process_batch(batch_df: DataFrame, version: int) -> None:
            fact_store.add(batch_df, version)
            if version == 0 and view.build_in_ranges:
                results.start(
                    view.build_in_ranges(facts.read(0), facts.stored_bytes(0))
                )
                return
            if version == 0:
                results.upsert(view.build(facts.read(version)), version)
                return
            fact_keys, result_keys = view.scope(
                facts.changelog(version, version),
                lambda keys: results.lookup(keys, version - 1),
            )
            with cached(fact_keys), cached(result_keys):
                recomputed = view.build(facts.lookup(fact_keys, version))
                recomputed = recomputed.join(
                    result_keys, result_keys.columns, "left_semi"
                )
                results.replace(recomputed, version, within=result_keys)

        self.each_batch(
            name, view.facts.rows, process_batch, [*fact_store.tables, results]
        )
        self.wait()
        return results.read().select(empty_result.columns)

    def wait(self) -> None:
        """Block until any query terminates, then stop the others. Query failures propagate."""
        self._await(self._queries)

    def stop(self) -> None:
        """Stop all queries and wait for pending merges. In-flight batches replay on restart."""
        for query in self._queries:
            query.stop()
        while self._merges:
            self._merges.pop().result()

    def _await(self, queries: list[StreamingQuery]) -> None:
        try:
            while not any(query.awaitTermination(1) for query in queries):
                pass
        finally:
            self.stop()

    def _start_merge(self, merge: Callable[[], object]) -> None:
        """Queue a background merge. Fail the current batch if an earlier merge failed."""
        while self._merges and self._merges[0].done():
            self._merges.pop(0).result()
        self._merges.append(self._upkeep.submit(merge))

    def _last_batch(self, log_dir: str) -> int:
        """Return the highest batch ID in a checkpoint log directory, or -1 if there is none."""
        names = (
            PurePosixPath(entry).stem for entry in glob(self.spark, f"{log_dir}/*")
        )
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def _check_progress(self, name: str, table: KeyedTable | BatchLog) -> None:
        """Validate the table version against the checkpoint.

        On a mismatch, batches would be missing or mistaken for replays.
        """
        last_committed = self._last_batch(f"{self.progress}/{name}/commits")
        last_started = self._last_batch(f"{self.progress}/{name}/offsets")
        if not last_committed <= table.version <= last_started:
            raise ValueError(
                f"{table.path} was not written with progress {self.progress}"
            )
