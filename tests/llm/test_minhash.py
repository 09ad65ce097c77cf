"""Test min-max hashing against exact pairwise Jaccard similarity."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from stockflow.llm.minhash import (
    DUPLICATE_GROUPS_SQL,
    drop_near_duplicates,
    find_near_duplicates,
    run_minhash_dedup,
)
from stockflow.llm.shingles import min_max_signatures, shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    create_df,
    generate_words,
    query_documents,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, collect_sorted_rows


def reference_groups(texts: list[str | None], percent: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}

    shingles = list(map(extract_shingles, texts))
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingles), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    components = reference_components(range(len(texts)), edges)
    return [(n, len(shingles[n]), root, n == root) for n, root in components.items()]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = generate_words(1, 10_004)
    shingles = shingle_sets(
        pa.array([" ".join(words[:8004]), " ".join(words[2000:])]), 5
    )
    left, right = min_max_signatures(shingles, 2000)
    match_rates = (left == right).reshape(-1, 2).mean(axis=0)
    assert match_rates.tolist() == pytest.approx([0.6, 0.6], abs=0.04)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_words(1, 104)
    other_words = generate_words(2, 104)
    texts = map(
        " ".join, [words, words[:89], words[:77], other_words, other_words[:88]]
    )
    groups = find_near_duplicates(documents(spark, texts), 85)
    assert [row[2] for row in collect_sorted_rows(groups)] == [0, 0, 0, 3, 4]


@pytest.mark.parametrize(
    ("percent", "block_documents"), [(85, 256), (85, 16), (80, 16)]
)
def test_handles_large_duplicate_cluster_and_shared_boilerplate(
    spark, percent, block_documents
):
    rng = random.Random(1)
    base = generate_words(1, 120)
    boilerplate = generate_words(2, 80)
    texts = [base] * 30
    for _ in range(200):
        variant = list(rng.choice([base, base, texts[-1]]))
        for _ in range(rng.randint(1, 5)):
            variant[rng.randrange(len(variant))] = f"edit{rng.randrange(3)}"
        texts.append(variant)
    texts += [
        boilerplate + generate_words(10 + n // 2, rng.randint(4, 40))
        for n in range(150)
    ]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    groups = find_near_duplicates(
        documents(spark, texts), percent, block_documents=block_documents
    )
    assert collect_sorted_rows(groups) == reference_groups(texts, percent)


def test_handles_edge_case_texts(spark):
    words = generate_words(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\n B",
        "a b b",
        "É",
        "é",
        " ".join(words),
        " ".join(words[999:]),
    ]
    groups = find_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    assert collect_sorted_rows(groups) == reference_groups(texts, 80)


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    expected_rows = [(1, "a b"), (3, "z"), (4, None), (5, None), (None, "a b")]
    rows = [*expected_rows, (1, "a b"), (2, "A B"), (3, "a b")]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    expected = with_conflicting_columns(
        create_df(spark, expected_rows, "doc_id long, text string")
    )
    assert_results_equal(drop_near_duplicates(docs), expected.toArrow())


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_dedup_end_to_end(spark, medium):
    assert_results_equal(
        run_minhash_dedup(spark, medium), query_documents(medium, DUPLICATE_GROUPS_SQL)
    )
