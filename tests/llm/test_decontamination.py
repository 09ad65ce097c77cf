"""Test pigeonhole matching against a dynamic-programming edit distance reference."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm.decontamination import (
    find_best_substring_match,
    decontaminate,
    run_decontamination,
    with_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, read_arrow_table


def reference_closest_substring(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def benchmark(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


def collect_leaks(df) -> list[list[tuple]]:
    return [list(map(tuple, row.leaks)) for row in df.orderBy("doc_id").collect()]


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_substring_match(pattern, text) == reference_closest_substring(
        pattern, text
    )


@pytest.mark.parametrize(
    ("percent", "block_chars"), [(0, 10**6), (15, 10**6), (30, 300)]
)
def test_finds_all_matches_within_max_edit_distance(spark, percent, block_chars):
    rng = random.Random(percent)
    items = [rng.choices("abcde", k=rng.randint(1, 40)) for _ in range(20)]
    texts = []
    for _ in range(60):
        edited = list(rng.choice(items))
        for _ in range(rng.randint(0, 6)):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abx", k=rng.randint(0, 1)
            )
        prefix, suffix = (rng.choices("abcde", k=rng.randint(0, 20)) for _ in range(2))
        texts.append(prefix + edited + suffix)

    def reference_leaks(text: list) -> list[tuple]:
        best_matches = [
            (n, *reference_closest_substring(item, text))
            for n, item in enumerate(items)
        ]
        return [
            leak
            for leak in best_matches
            if leak[1] <= len(items[leak[0]]) * percent // 100
        ]

    tables = documents(spark, map(" ".join, texts)), benchmark(
        spark, map(" ".join, items)
    )
    assert collect_leaks(with_leaks(*tables, percent, block_chars)) == list(
        map(reference_leaks, texts)
    )


def test_matches_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    items = benchmark(spark, [None, "?!", "Où est la gare, s'il vous plaît?"])
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(1, 200_000)) + "\nOÙ est\tla gare - s il vous plaît",
    ]
    leaks_df = with_leaks(documents(spark, texts), items.union(items))
    assert collect_leaks(leaks_df) == [[]] * len(EDGE_CASE_TEXTS) + [[(2, 0, 200_008)]]


def test_preserves_clean_rows_without_shuffle(spark):
    rows = [
        (1, "a leaked item"),
        (1, "clean"),
        (None, "clean"),
        (None, None),
        (1, "clean"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    clean_df = decontaminate(
        docs, create_df(spark, [(None, "leaked item")], "item_id long, text string")
    )
    assert clean_df.collect() == docs.collect()[1:]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_inputs(spark):
    assert decontaminate(documents(spark, []), benchmark(spark, ["item"])).isEmpty()
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert decontaminate(docs, benchmark(spark, [])).collect() == docs.collect()


def test_decontamination_end_to_end(spark, medium):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    items = dict(zip(*read_arrow_table(medium, "benchmark").to_pydict().values()))
    texts = {
        row["doc_id"]: row["text"]
        for row in read_arrow_table(medium, "documents").to_pylist()
    }
    results = run_decontamination(spark, medium).collect()
    flagged = {
        row.doc_id: row.item_ids.split(",") for row in results if row.contaminated
    }
    exact_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items.values())
    }
    assert len(results) == len(texts)
    assert exact_match_ids and exact_match_ids <= set(flagged)
    for doc_id, item_ids in flagged.items():
        item = tokenize(items[int(item_ids[0])])
        assert (
            reference_closest_substring(item, tokenize(texts[doc_id]))[0]
            <= len(item) * 0.15
        )
