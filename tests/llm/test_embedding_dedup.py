"""Test the quantised index against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from stockflow.llm.embedding_dedup import (
    find_embedding_duplicates,
    measure_recall,
    run_embedding_dedup,
)
from stockflow.llm.quantizer import fit_index, l2_normalize
from tests.llm.support import reference_components, create_df, with_conflicting_columns
from tests.support import collect_sorted_rows, read_arrow_table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [(n, adjacency[n].sum(), root, n == root) for n, root in components.items()]


def collect_duplicates(spark, vectors: np.ndarray, **options) -> list[tuple]:
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return collect_sorted_rows(find_embedding_duplicates(vectors_df, **options))


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.normal(size=(1500, 64)))
    just_above = rotate_vectors(unit_vectors, 0.901, rng)
    just_below = rotate_vectors(unit_vectors, 0.899, rng)
    vectors = np.concatenate([unit_vectors, 3 * just_above, just_below])
    actual = np.array([row[1] for row in collect_duplicates(spark, vectors)])
    expected = np.array([row[1] for row in reference_duplicates(vectors)])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() > 0


@pytest.mark.parametrize("block_vectors", [100, 4096])
def test_edge_counts_are_exact_in_and_around_dense_cluster(spark, block_vectors):
    rng = np.random.default_rng(2)
    centre = np.repeat(l2_normalize(rng.normal(size=(1, 30))), 200, axis=0)
    dense_cluster = [
        centre,
        *(rotate_vectors(centre, cosine, rng) for cosine in (0.995, 0.96, 0.92)),
    ]
    vectors = rng.permutation(
        np.concatenate([*dense_cluster, rng.normal(size=(600, 30))])
    )
    assert len(fit_index(l2_normalize(vectors), 19, 0.9, 1.0, crowd=256).anchors)
    actual = collect_duplicates(spark, vectors, recall=1.0, block_vectors=block_vectors)
    assert actual == reference_duplicates(vectors)


@pytest.mark.parametrize("block_vectors", [30, 4096])
def test_full_recall_counts_edges_across_inverted_lists_once(spark, block_vectors):
    vectors = np.random.default_rng(5).normal(size=(1200, 5))
    actual = collect_duplicates(spark, vectors, recall=1.0, block_vectors=block_vectors)
    assert actual == reference_duplicates(vectors)


def test_recall_is_measured_against_brute_force(spark):
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize(rng.normal(size=(1000, 32)))
    pairs = np.concatenate([unit_vectors, rotate_vectors(unit_vectors, 0.91, rng)])
    vectors_df = create_df(spark, enumerate(pairs.tolist()), VECTOR_SCHEMA)
    low_recall_df = find_embedding_duplicates(vectors_df, recall=0.1)
    edge_count = sum(
        n_links
        for (n_links,) in collect_sorted_rows(
            low_recall_df.filter("vec_id % 50 = 0"), "n_links"
        )
    )
    assert measure_recall(vectors_df, low_recall_df) == edge_count / 40 < 1


def test_quantised_distances_prune_most_pairs_without_false_negatives():
    unit_vectors = l2_normalize(np.random.default_rng(3).normal(size=(2000, 64)))
    index = fit_index(unit_vectors, 20, 0.9, 0.99, crowd=100)
    list_ids = index.home_lists(unit_vectors)
    members = unit_vectors[list_ids == 0]
    codes, errors = index.encode(members, np.zeros(len(members), int))
    lower_bounds = (
        np.sqrt(index.coded_distances(unit_vectors, 0, codes)) - errors[:, None]
    )
    assert (
        lower_bounds <= np.linalg.norm(members[:, None] - unit_vectors, axis=2) + 1e-4
    ).all()
    assert (lower_bounds <= math.sqrt(0.2)).mean() < 0.01
    assert 1 + index.probed_lists(unit_vectors, list_ids).sum(axis=1).mean() < 10


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(100 + n, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (-2, [1e300, 0.0]), (None, [1.0, 0.0])]
    rows += [
        (3, [-1.0, 0.0]),
        (3, [1e-300, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0]),
        (6, [3.0]),
    ]
    actual = collect_sorted_rows(
        find_embedding_duplicates(
            with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
        )
    )
    assert actual[:3] == [(-2, 2, -2, True), (1, 2, -2, False), (3, 2, -2, False)]
    assert actual[3:6] == [(4, 0, 4, True), (5, 1, 5, True), (6, 1, 5, False)]
    assert actual[6:] == [(n, 0, n, True) for n in range(100, 112)]


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(create_df(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_embedding_dedup_end_to_end(spark, small):
    vectors = (
        read_arrow_table(small, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    assert collect_sorted_rows(
        run_embedding_dedup(spark, small)
    ) == reference_duplicates(np.array(vectors))
