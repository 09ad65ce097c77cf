"""Executor-side shingling, min-max hash signatures and exact Jaccard comparison."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockflow.llm.words import (
    counts_to_offsets,
    is_new_value,
    mix64,
    split_words,
    expand_run_lengths,
    hash_windows,
)

# Each permutation contributes two values to a band: its minimum and its maximum.
PERMUTATIONS_PER_BAND = 3

_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes, after ASCII lowercasing.

    A shorter text produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    shingles = hash_windows(hashes, counts_to_offsets(lengths + padding), width)
    offsets = counts_to_offsets(np.bincount(shingles.rows, minlength=len(texts)))
    sorted_hashes = (
        np.sort(shingles.hashes[start:stop]) for start, stop in pairwise(offsets)
    )
    return [values[is_new_value(values)] for values in sorted_hashes]


def bands_needed(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed to miss at most `miss_rate` of pairs at `similarity`."""
    collision_prob = similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )


def min_max_signatures(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return the interleaved minimum and maximum hashes of each set under each permutation.

    Each value matches between two sets with probability equal to their Jaccard similarity, which
    halves the number of permutations needed (Ji, Li, Yan, Tian and Zhang, 2013).
    """
    seeds = mix64(np.arange(2 * num_permutations)).astype(np.uint32).reshape(2, -1, 1)
    multipliers, offsets = seeds[0] | 1, seeds[1]
    signatures = np.zeros((len(sets), num_permutations, 2), np.uint32)
    signatures[:, :, 0] = np.iinfo(np.uint32).max
    for (min_hashes, max_hashes), shingles in zip(signatures.swapaxes(1, 2), sets):
        for start in range(0, len(shingles), _BATCH_SIZE):
            permuted = multipliers * shingles[start : start + _BATCH_SIZE].astype(
                np.uint32
            )
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
    return signatures.reshape(len(sets), 2 * num_permutations)


def band_keys(sets: list[np.ndarray], num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per set and band, hashing the band index and signature slice."""
    signatures = min_max_signatures(sets, num_bands * PERMUTATIONS_PER_BAND)
    keys = mix64(np.arange(num_bands))
    for values in np.moveaxis(signatures.reshape(len(sets), num_bands, -1), 2, 0):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def similar_pairs(
    sets: list[np.ndarray], similarity_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of non-empty sets whose Jaccard similarity meets `similarity_percent`."""
    sizes = np.array([len(shingles) for shingles in sets])
    set_ids, _ = expand_run_lengths(sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_new = is_new_value(shingles[order])
    is_shared = ~(is_new & np.roll(is_new, -1))
    set_ids = set_ids[order][is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1

    overlap = np.zeros((len(sets), len(sets)), np.int64)
    batch_offsets = [
        *np.flatnonzero(is_new_value(columns // _BATCH_SIZE)),
        len(columns),
    ]
    for start, stop in pairwise(batch_offsets):
        incidence = np.zeros(
            (len(sets), columns[stop - 1] % _BATCH_SIZE + 1), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] % _BATCH_SIZE] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - overlap
    return np.nonzero(np.triu(100 * overlap >= similarity_percent * union, 1))
