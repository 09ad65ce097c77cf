"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item that allows `k` edits is split into `k + 1` segments. By the pigeonhole principle, every
match contains at least one segment unchanged. Segments are looked up by hash, and only the text
around a hit is verified, using the bit-parallel edit distance of Myers (1999). The corpus is never
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from stockflow.llm.corpus import normalize_text, limit_arrow_batch_bytes, read_corpus
from stockflow.llm.words import iter_chunk_slices, split_words, hash_windows
from stockflow.session import materialize

ERROR_PERCENT = 15
BLOCK_CHARS = 4_000_000

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Longer segments are looked up by a prefix of this many words, which cannot miss a match.
_LOOKUP_WORDS = 8
_LEAKS_TYPE = ArrayType(
    StructType()
    .add("item_id", LongType())
    .add("distance", IntegerType())
    .add("end_word", IntegerType())
)


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a `leaks` column listing the `items` (`item_id`, `text`) found in each document's `text`.

    Words are case-insensitive runs of letters and digits. An item matches if its word-level edit
    distance (insertions, deletions and substitutions) to some span of the document is at most
    `error_percent` of its word count, rounded down. Each leak reports the minimum `distance` and
    the 1-based `end_word` of the first span with that distance. Leaks are sorted by item id.

    Items are broadcast in blocks of `block_chars` characters, with one pass over the documents per
    block, so memory usage is bounded regardless of benchmark size.

    Each row is matched independently on its full text, so duplicate rows, duplicate ids and null
    ids are safe. Documents and items whose text is null or has no words never match. Duplicate
    items count once. Other columns are preserved, but an existing `leaks` column is overwritten.
    Either input may be empty.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    limit_arrow_batch_bytes(docs.sparkSession)
    docs = docs.withColumn("leaks", F.array().cast(_LEAKS_TYPE))
    for block_idx, block in enumerate(_iter_item_blocks(items, block_chars)):
        if block_idx:
            docs = materialize(docs)
        index_bc = docs.sparkSession.sparkContext.broadcast(
            _build_item_index(block, error_percent)
        )
        docs = docs.withColumn(
            "leaks", F.sort_array(F.concat("leaks", _build_leaks_column(index_bc)))
        )
    return docs


def decontaminate(
    docs: DataFrame, items: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Return the rows of `docs` in which `with_leaks` finds no item, preserving all columns."""
    annotated = with_leaks(
        docs.select("text", F.struct("*").alias("row")), items, error_percent
    )
    return annotated.where(F.size("leaks") == 0).select("row.*")


def find_best_substring_match(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the edit distance and end position of the first best match of `pattern` in `text`.

    The current column of the distance matrix is stored as two bit vectors, marking the rows where
    the vertical delta is +1 (`v_pos`) and -1 (`v_neg`).
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq_mask = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        v_neg = (h_pos << 1) & diag_zero & full_mask
        v_pos = ((h_neg << 1) | ~((h_pos << 1) | diag_zero)) & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _iter_item_blocks(items: DataFrame, max_chars: int) -> Iterator[list[Row]]:
    """Yield the distinct items that contain words, in blocks of at most `max_chars` characters.

    An item longer than the limit gets its own block.
    """
    normalized = items.select(
        F.col("item_id").cast("long"), normalize_text(_WORD_CHARACTERS).alias("text")
    )
    block, n_chars = [], 0
    for item in materialize(
        normalized.where(F.trim("text") != "").distinct()
    ).toLocalIterator():
        if block and n_chars + len(item.text) > max_chars:
            yield block
            block, n_chars = [], 0
        block.append(item)
        n_chars += len(item.text)
    if block:
        yield block


def _build_item_index(block: list[Row], error_percent: int) -> tuple[list, dict]:
    """Return the items as (id, word hashes, max edits), and a segment index keyed by width.

    Each width maps to an index of segment hashes and a parallel list of each segment's
    occurrences, as (item index, offset in the item) pairs.
    """
    words = split_words(pa.array([item.text for item in block]))
    hashes = words.hashes()
    items = []
    occurrences_by_width = defaultdict(list)
    for item_idx, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        length = stop - start
        max_edits = length * error_percent // 100
        items.append((block[item_idx].item_id, hashes[start:stop], max_edits))
        for low, high in pairwise(
            length * i // (max_edits + 1) for i in range(max_edits + 2)
        ):
            occurrences_by_width[min(high - low, _LOOKUP_WORDS)].append((item_idx, low))

    segment_index = {}
    for width, occurrences in occurrences_by_width.items():
        window_hashes = hash_windows(hashes, words.bounds[[0, -1]], width).hashes
        by_hash = defaultdict(list)
        for item_idx, offset in occurrences:
            by_hash[window_hashes[words.bounds[item_idx] + offset]].append(
                (item_idx, offset)
            )
        segment_index[width] = (
            pd.Index(list(by_hash), dtype=np.uint64),
            list(by_hash.values()),
        )
    return items, segment_index


def _build_leaks_column(index_bc: Broadcast) -> Column:
    @F.arrow_udf(_LEAKS_TYPE)
    def find_leaks(texts: pa.Array) -> pa.Array:
        results = [
            leaks
            for chunk in iter_chunk_slices(texts)
            for leaks in _search_leaks(texts[chunk], *index_bc.value)
        ]
        return pa.array(results, to_arrow_type(_LEAKS_TYPE))

    return find_leaks(normalize_text(_WORD_CHARACTERS))


def _search_leaks(
    texts: pa.Array, items: list, segment_index: dict
) -> Iterator[list[tuple]]:
    """Yield the list of leaks found in each text."""
    words = split_words(texts)
    hashes = words.hashes()
    hits = defaultdict(list)
    for width, (segment_hashes, occurrences) in segment_index.items():
        windows = hash_windows(hashes, words.bounds, width)
        segment_ids = segment_hashes.get_indexer(windows.hashes)
        for hit in np.flatnonzero(segment_ids >= 0):
            hits[int(windows.rows[hit])].append(
                (int(windows.positions[hit]), occurrences[segment_ids[hit]])
            )

    for row, (start, stop) in enumerate(pairwise(words.bounds)):
        candidates = defaultdict(set)
        for position, occurrences in hits.get(row, ()):
            for item_idx, offset in occurrences:
                candidates[item_idx].add(position - offset)
        results = (
            _verify_candidate(hashes[start:stop], starts, *items[idx])
            for idx, starts in candidates.items()
        )
        yield [leak for leak in results if leak]


def _verify_candidate(
    text: np.ndarray,
    starts: set[int],
    item_id: int,
    pattern: np.ndarray,
    max_edits: int,
) -> tuple | None:
    """Return the leak for the item's best match near `starts`, or None if it exceeds `max_edits`."""
    spans = []
    for start in sorted(starts):
        low = max(start - max_edits, 0)
        high = start + len(pattern) + max_edits
        if spans and low <= spans[-1][1]:
            low = spans.pop()[0]
        spans.append((low, high))
    leak = None
    for low, high in spans:
        distance, end = find_best_substring_match(
            pattern.tolist(), text[low:high].tolist()
        )
        if distance <= max_edits:
            leak = (item_id, distance, low + end)
            max_edits = distance - 1
    return leak


def run_decontamination(
    spark: SparkSession, source: str, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    docs = read_corpus(spark, source).select("doc_id", "text")
    return with_leaks(
        docs, read_corpus(spark, source, "benchmark"), error_percent
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.array_min("leaks.distance").alias("least_distance"),
    )
