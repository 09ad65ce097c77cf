"""Test mixing targets against hand-computed values, and sampling thresholds against a sort by hash."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockflow.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    plan_mix,
    run_source_mix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, read_arrow_table

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def corpus(spark, counts: dict):
    """Create a DataFrame with the given number of ten-word documents per source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return create_df(
        spark,
        [(n, source, "w " * 10) for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


def test_caps_small_sources_at_three_epochs_and_redistributes_remainder(spark):
    # Split 1400 words by weights 1, 2, 3, 1. Capping "b" at 30 pushes "a" over its own cap of 450.
    plan = plan_mix(
        corpus(spark, {"B": 64, "a": 15, "b": 1, None: 60}), cycling_weights()
    )
    sampled_totals = plan.groupBy("source", "target").agg(
        F.sum(F.expr("size * copies"))
    )
    assert collect_sorted_rows(sampled_totals) == [
        (None, 460, 460),
        ("B", 460, 460),
        ("a", 450, 450),
        ("b", 30, 30),
    ]


def test_samples_are_nested_and_bucket_refinement_finds_exact_threshold(
    spark, monkeypatch
):
    docs = corpus(spark, {"a": 300, "b": 100})
    weights = named_weights({"a": 1, "b": 1})
    shares = [0.1, 0.5, 1.25]
    baseline = collect_sorted_rows(
        plan_mix(docs, weights, shares), "doc_id", "share", "copies"
    )
    monkeypatch.setattr("stockflow.llm.mixing.BUCKETS", 8)
    plan = plan_mix(docs.repartition(5), weights, shares)
    assert sorted(collect_sorted_rows(plan, "doc_id", "share", "copies")) == sorted(
        baseline
    )
    copies = {(doc_id, share): count for doc_id, share, count in baseline}
    assert all(copies[n, 0.1] <= copies[n, 0.5] <= copies[n, 1.25] for n in range(400))
    assert [sum(copies[n, share] for n in range(300)) for share in shares] == [
        20,
        100,
        250,
    ]


def test_mix_replicates_rows_according_to_plan(spark):
    docs = with_conflicting_columns(
        corpus(spark, {"a": 50, "b": 10, "unlisted": 5, None: 5})
    )
    weights = named_weights({"a": 1, "b": 1, None: 1})
    mixed_df = mix_sources(docs, weights)
    planned_copies = dict(
        collect_sorted_rows(
            plan_mix(docs, weights).filter("copies > 0"), "doc_id", "copies"
        )
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert set(mixed_df.collect()) <= set(
        docs.filter("source IS DISTINCT FROM 'unlisted'").collect()
    )


def test_handles_edge_case_rows(spark):
    rows = [(n, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "long", "w " * 300_000),
        (20, "none", None),
        *[(21, "twice", "a b")] * 2,
    ]
    plan = plan_mix(
        create_df(spark, rows, DOCUMENT_SCHEMA), cycling_weights()
    ).collect()
    sizes = Counter((doc_id, len(split_words(text))) for doc_id, _, text in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    assert {row.source: row.copies for row in plan} == {
        "odd": 3,
        "long": 1,
        "none": 0,
        "twice": 3,
    }


def test_handles_empty_input(spark):
    assert plan_mix(corpus(spark, {}), cycling_weights()).isEmpty()
    assert mix_sources(corpus(spark, {}), cycling_weights()).isEmpty()


def test_source_mix_end_to_end(spark, medium):
    docs = read_arrow_table(medium, "documents").to_pylist()
    sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    by_source = defaultdict(list)
    for row in run_source_mix(spark, medium).collect():
        by_source[row.source].append(row)
        assert row.size == sizes[row.doc_id] and row.taken <= 3 * row.size
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        sum(sizes.values())
    )
    for rows in by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
