"""Test that sharding is balanced and deterministic, with contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stockflow.llm.sharding import (
    plan_shards,
    run_sharding,
    shard_documents,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_arrow_table


def get_shard_sizes(rows) -> list[int]:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]


def test_sharding_end_to_end(spark, medium):
    docs = read_arrow_table(medium, "documents").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    rows = run_sharding(spark, medium).collect()
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "bytes")
        for n, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 24 and max(shard_sizes) <= 1.01 * min(shard_sizes)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_skewed_group_spans_few_shards_and_plan_is_deterministic(spark):
    docs = documents(spark, [f"{n if n % 3 else 0:04d}" for n in range(1200)])
    plan = plan_shards(docs, shards=8)
    rows = plan.collect()
    assert max(get_shard_sizes(rows)) <= 1.02 * min(get_shard_sizes(rows))
    assert len({row.shard for row in rows if row.doc_id % 3 == 0}) == 3
    assert collect_sorted_rows(
        plan_shards(docs.repartition(7), shards=8)
    ) == collect_sorted_rows(plan)


def test_label_propagation_cuts_fewer_edges_than_hash_partitioning(spark):
    rng = random.Random(1)
    edge_ids_by_node = defaultdict(list)
    edges = [(n, n - n % 20 + rng.randrange(20)) for n in range(800) for _ in range(4)]
    for edge_id, edge in enumerate(edges):
        for node in edge:
            edge_ids_by_node[node].append(edge_id)
    rows = [
        (node, f"{node:04d}", edge_ids) for node, edge_ids in edge_ids_by_node.items()
    ]
    docs = create_df(spark, rows, "doc_id long, text string, links array<long>")

    def count_cut_edges(max_rounds: int) -> int:
        assignments = plan_shards(
            docs, 4, F.col("links"), max_rounds, slack=0.2
        ).collect()
        assert max(get_shard_sizes(assignments)) <= 1.2 * 800 * 12 / 4
        shard_by_doc = {row.doc_id: row.shard for row in assignments}
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)

    assert count_cut_edges(8) < 0.4 * count_cut_edges(0)


def test_write_preserves_edge_case_rows_and_partitions_by_shard(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "long " * 200_000),
        *[(9, "again")] * 5000,
    ]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    write_shards(shard_documents(docs, shards=3), f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter((row.doc_id, row.text) for row in written) == Counter(rows)
    assert {(row["node"], row["a.b"]) for row in written} == {("extra", "extra")}
    assert (
        len(get_shard_sizes(written)) == len(list(tmp_path.glob("shards/shard=*"))) == 3
    )


def test_handles_empty_input(spark):
    assert shard_documents(documents(spark, [])).isEmpty()
