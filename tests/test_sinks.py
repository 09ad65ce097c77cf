"""Tests for keyed tables, batch logs and the shared storage directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockflow.schemas import LONG, TEXT, struct
from stockflow.session import materialize, scratch, get_shared_folder
from stockflow.sinks.batch_log import BatchLog
from stockflow.sinks.keyed_table import KeyedTable
from tests.support import get_physical_plan, collect_sorted_rows, track_input_rows

SCHEMA = struct(value=TEXT, id=LONG)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])


def create_entries_df(spark, *rows):
    return spark.createDataFrame(
        rows, "id long, value string, tombstone boolean"
    ).coalesce(1)


def test_keyed_table_matches_reference_dict_across_compactions(spark, open_table):
    rng = random.Random(1)
    table = open_table()
    snapshots = [{}]
    for version in range(18):
        batch = [
            (n, str(version), rng.random() < 0.3) for n in rng.sample(range(20), 4)
        ]
        table.upsert(create_entries_df(spark, *batch))
        state = snapshots[-1] | {key: value for key, value, _ in batch}
        snapshots.append({k: v for k, v in state.items() if (k, v, True) not in batch})

    reader = open_table()
    assert reader.read().columns == ["id", "value"]
    for version in (-1, 0, 6, 7, 8, 15, 17):
        assert collect_sorted_rows(reader.read(version)) == sorted(
            snapshots[version + 1].items()
        )
    keys_df = spark.range(5, 12)
    assert collect_sorted_rows(reader.lookup(keys_df)) == sorted(
        item for item in snapshots[-1].items() if 5 <= item[0] < 12
    )

    active_dirs = {Path(file).parent.parent.name for file in reader.read().inputFiles()}
    assert len(active_dirs) == 4
    assert len(reader.superseded()) == 16
    assert not active_dirs & {Path(path).name for path in reader.superseded()}


def test_upsert_ignores_replayed_versions_and_rejects_version_gaps(spark, open_table):
    open_table().upsert(create_entries_df(spark, (1, "first", False)), 0)
    open_table().upsert(create_entries_df(spark, (1, "replay", False)), 0)
    assert collect_sorted_rows(open_table().read()) == [(1, "first")]
    with pytest.raises(ValueError, match="too old"):
        open_table().upsert(create_entries_df(spark, (1, "later", False)), 2)
    with pytest.raises(FileNotFoundError):
        open_table().read(1)


def test_uncommitted_write_is_not_visible(spark, open_table, tmp_path):
    create_entries_df(spark, (1, "half written", False)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/changes/v00000000-00000000-abc")
    assert open_table().version == -1
    open_table().upsert(create_entries_df(spark, (1, "whole", False)))
    assert collect_sorted_rows(open_table().read()) == [(1, "whole")]


def test_replace_writes_only_changed_rows_within_scope(spark, open_table):
    table = open_table()
    table.upsert(create_entries_df(spark, *[(n, "old", False) for n in range(4)]))
    replacement_df = create_entries_df(
        spark, (0, "old", False), (1, "new", False)
    ).drop("tombstone")
    table.replace(replacement_df, within=spark.range(3))
    assert collect_sorted_rows(table.changelog(1), "id", "value", "tombstone") == [
        (1, "new", False),
        (2, None, True),
    ]
    assert collect_sorted_rows(table.read()) == [(0, "old"), (1, "new"), (3, "old")]


def test_each_key_stays_in_one_of_six_buckets(spark, open_table):
    table = open_table()
    for value in "ab":
        table.upsert(spark.range(200).withColumn("value", F.lit(value)))
    bucket = F.regexp_extract(F.input_file_name(), r"bucket_of_6=(\d+)", 1).cast("int")
    key_buckets_df = table.changelog().select("id", bucket.alias("bucket")).distinct()
    assert key_buckets_df.count() == 200
    assert collect_sorted_rows(key_buckets_df.select("bucket").distinct()) == [
        (n,) for n in range(6)
    ]


def test_lookup_prunes_buckets_and_pushes_down_key_filter(spark, open_table, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    table = open_table()
    table.upsert(spark.range(200).withColumn("value", F.lit("a")))
    result_df = table.lookup(spark.range(7, 8))
    assert collect_sorted_rows(result_df) == [(7, "a")]
    assert "EqualTo(id,7)" in get_physical_plan(result_df)
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 1


def test_lookup_handles_different_key_type_and_bucket_count(spark, open_table):
    table = open_table()
    table.upsert(spark.range(200).withColumn("value", F.lit("a")))
    keys_df = spark.range(7, 8).select(F.col("id").cast("int"))
    for num_buckets in (5, 6, 64):
        reader = KeyedTable(spark, table.path, SCHEMA, ["id"], num_buckets)
        assert collect_sorted_rows(reader.lookup(keys_df)) == [(7, "a")]


@pytest.mark.parametrize("new_ids", [10, 2000])
def test_lookup_skips_data_between_old_and_new_ids(spark, tmp_path, new_ids):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], buckets=1)
    table.upsert(spark.range(200_000).repartition(20).withColumn("value", F.lit("a")))
    assert table.changelog().count() == 200_000
    keys_df = spark.range(200_000 - new_ids, 200_000).union(
        spark.range(5, 150_000, 50_000)
    )
    with track_input_rows(spark) as get_input_row_count:
        assert table.lookup(keys_df).count() == new_ids + 3
    assert get_input_row_count() < 5 * new_ids + 1000


def test_lookup_supports_arbitrary_string_keys(spark, tmp_path):
    keys = ["", "it's", "back\\", "\U0001f600", "a OR b", *map(str, range(100))]
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["value"])
    table.upsert(create_entries_df(spark, *[(1, key, False) for key in keys]))
    for lookup_keys in (keys[:5], keys[:90]):
        keys_df = create_entries_df(
            spark, *[(1, key, False) for key in [*lookup_keys, None]]
        )
        assert collect_sorted_rows(table.lookup(keys_df.select("value"))) == [
            (key, 1) for key in sorted(lookup_keys)
        ]


def test_batch_log_ignores_replayed_and_failed_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA, ["value"])
    assert log.read().isEmpty()
    log.append(create_entries_df(spark, (1, "first", False)), 0)
    log.append(create_entries_df(spark, (1, "replay", False)), 0)
    with pytest.raises(PySparkException):
        log.append(
            spark.range(3).selectExpr("1 div (id - 2) AS id", "'failed' AS value"), 1
        )
    log.append(create_entries_df(spark, (2, "second", False)), 1)
    assert collect_sorted_rows(log.read()) == [("first", 1, 0), ("second", 2, 1)]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as write_scratch:
        files = [
            Path(file.removeprefix("file:"))
            for file in write_scratch(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(master: str, conf: dict):
        spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_shared_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///c/"})
        )
        == "hdfs:///c"
    )
    assert get_shared_folder(make_mock_session("local[2]", {})).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", {}))
