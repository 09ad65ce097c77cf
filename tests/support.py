"""Helpers for writing small source datasets and comparing results."""

import math
import random
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockflow.expected import build_expected_sql, list_jobs_with_expected_sql
from stockflow.jobs import discover_jobs
from stockflow.schemas import CHANGE_TABLES, TABLE_SCHEMAS

JOBS = discover_jobs()
STREAMED_TABLES = [*CHANGE_TABLES.values(), "change_envelopes"]


def add_rows(
    source: Path | str, table: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append rows to a source table as a single Parquet file."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a dotfile, which Spark ignores, then rename so running streams never read a partial file.
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(rows, table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_source(source: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write the given rows to a source directory and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        add_rows(source, table, tables.get(table, []))
    return str(source)


def read_arrow_table(source: Path | str, table: str) -> pa.Table:
    return pq.read_table(Path(source) / f"{table}.parquet")


def deliveries(source: str, target_dir: Path, num_batches: int):
    """Copy a source directory in batches. Streamed rows arrive out of order, with some duplicates."""
    for batch in range(num_batches):
        for table in TABLE_SCHEMAS:
            rows = read_arrow_table(source, table)
            if table in STREAMED_TABLES:
                indices = random.Random(1).sample(range(len(rows)), len(rows))
                add_rows(
                    target_dir,
                    table,
                    rows.take(indices[batch::num_batches] + indices[:10]),
                )
            elif batch == 0:
                add_rows(target_dir, table, rows)
        yield str(target_dir)


def query_duckdb(source: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in a source directory."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    non_float_indices = [
        n
        for n, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows, key=lambda row: [(row[n] is not None, row[n]) for n in non_float_indices]
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_results_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(df: DataFrame, job: str, source: Path | str) -> None:
    """Assert that `df` matches the output of the job's reference SQL on the source directory."""
    assert_results_equal(
        df,
        query_duckdb(
            source, build_expected_sql(list_jobs_with_expected_sql()[job], job)
        ),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting the given columns (all by default)."""
    return _sorted_rows(df.select(*columns or ["*"]).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def track_input_rows(spark: SparkSession) -> AbstractContextManager[Callable[[], int]]:
    """Track input rows read within a `with` block, yielding a function that returns the count."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_output_rows(spark: SparkSession) -> AbstractContextManager[Callable[[], int]]:
    """Track rows shuffled or written within a `with` block, yielding a function that returns the count."""
    return _track_stage_metric(
        spark, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


@contextmanager
def _track_stage_metric(
    spark: SparkSession, measure: Callable
) -> Iterator[Callable[[], int]]:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return jvm_context.dagScheduler().nextStageId()

    def get_total() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo, range(*stage_id_bounds)
        )
        return sum(
            measure(jvm_context.statusStore().lastStageAttempt(stage_id))
            for stage_id in stage_ids
        )

    stage_id_bounds = [get_next_stage_id()]
    yield get_total
    stage_id_bounds.append(get_next_stage_id())
