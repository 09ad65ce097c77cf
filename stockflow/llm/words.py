"""Vectorized word splitting and hashing of text batches within a task, using Arrow and NumPy."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are about 20x the size of the input text, so process batches in chunks.
CHUNK_BYTES = 2 * 1024**2

# The odd multipliers of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Words(NamedTuple):
    """Flattened, dictionary-encoded words of a batch. Text `i` starts at offset `bounds[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.codes
        ]


class HashedWindows(NamedTuple):
    """Sliding window hashes, with each window's row index and start position within its text."""

    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray


def iter_chunk_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about `target_bytes` each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(is_new_value(counts_to_offsets(sizes)[:-1] // target_bytes))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = word_lists.value_lengths().fill_null(0).to_numpy()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), counts_to_offsets(counts)
    )


def hash_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> HashedWindows:
    """Hash each sliding window of `width` hashes in order, without crossing text boundaries."""
    rows, positions = expand_run_lengths(np.maximum(np.diff(bounds) - width + 1, 0))
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes *= _HASH_STEP
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return HashedWindows(
        mix64(window_hashes[bounds[rows] + positions]), rows, positions
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to pseudorandom 64-bit values with a bijective mixing function."""
    mixed = values.astype(np.uint64) + _HASH_STEP
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return run_ids, (
        np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]
    ).astype(np.int32)


def is_new_value(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
