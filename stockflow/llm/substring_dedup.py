"""Cross-document substring deduplication using a De Bruijn graph.

Each k-gram (`k` consecutive words) is an edge between two nodes of `k - 1` words, and each
document is a walk through the graph.

1. Group edges by hash. An edge shared by several documents is identified by its source: the
   document and position of its first occurrence. Its colour is a fingerprint of the walks that
   traverse it.
2. Compact non-branching paths into unitigs. A node is non-branching if it has an incoming and an
   outgoing edge of the same colour, meaning that no walk joins or leaves there. A join finds the
   remaining nodes, which are the unitig boundaries.
3. Compute a digest of each unitig's words in its source document. Later occurrences are verified
   against this digest before they are removed.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.corpus import (
    WHITESPACE_PATTERN,
    limit_arrow_batch_bytes,
    deduplicate_by_key,
    read_corpus,
    text_or_empty,
    workspace,
)
from stockflow.llm.packets import pack, unpack
from stockflow.llm.words import (
    counts_to_offsets,
    iter_chunk_slices,
    is_new_value,
    mix64,
    split_words,
    hash_windows,
)
from stockflow.session import materialize

WINDOW_WORDS = 13
BUCKET_TEXT_BYTES = 12 * 1024**2

# Use a larger chunk size than the default so that each packet holds more edges.
_PACKED_TEXT_BYTES = 4 * 1024**2
# Salt edges that occur in more than this many documents within a chunk.
_HOT_EDGE_THRESHOLD = 4
_PACKETS_SCHEMA = (
    "bucket int, count int, lowest_id long, edges binary, ids binary, positions binary"
)
_STEPS_SCHEMA = (
    "doc_id long, position int, source_id long, source_position int, colour long"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: int, end: int>>"
)

REMOVED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats
    FROM phrases
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def remove_repeated_spans(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a k-gram that also occurs in a document with a lower `doc_id`.

    Words are matched exactly, and duplicates are detected on the original input. Returns `doc_id`,
    the remaining `text` with whitespace preserved, `n_words` before removal, `n_removed`, and the
    `removed` spans as zero-based, end-exclusive word offsets.

    Every span is verified before removal. A duplicate k-gram is missed only if its hash collides
    with an earlier k-gram's, which affects fewer than one in ten billion at any corpus size.

    Repeats within a document are kept unless they also occur in an earlier document. Texts with
    fewer than `k` words, including null and empty ones, are unchanged, and long texts are not
    truncated. Rows with a null id are dropped, and duplicate ids resolve to the row with the
    greatest text. Other columns are ignored. Empty input returns no rows.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    docs = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    with workspace(docs.sparkSession) as store:
        occurrences = store(_find_repeated_edges(docs, k))
        unitigs = _compact_into_unitigs(occurrences.where("colour IS NOT NULL"))
        unitigs = store(_with_digests(store(unitigs), docs, k))
        matches = occurrences.where("doc_id > source_id").join(
            unitigs, ["source_id", "source_position"]
        )
        candidate = F.struct("position", "edges", "digest")
        candidates = materialize(
            matches.groupBy("doc_id").agg(F.collect_list(candidate).alias("claims"))
        )
    return docs.join(candidates, "doc_id", "left").mapInArrow(
        partial(_remove_spans_from_batches, k=k), _RESULT_SCHEMA
    )


def _find_repeated_edges(docs: DataFrame, k: int) -> DataFrame:
    """Find each shared edge's first occurrence per document. Only source rows have a `colour`."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(4 * num_partitions, text_bytes // BUCKET_TEXT_BYTES)

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], _PACKED_TEXT_BYTES):
                yield _build_edge_packets(batch[rows], k, num_buckets)

    # Sorting also makes salting deterministic across task retries.
    packets = docs.sortWithinPartitions("doc_id").mapInArrow(
        build_packets, _PACKETS_SCHEMA
    )
    return packets.groupBy("bucket").applyInArrow(_find_shared_steps, _STEPS_SCHEMA)


def _build_edge_packets(
    docs: pa.RecordBatch, k: int, num_buckets: int
) -> pa.RecordBatch:
    """Pack edge occurrences into one packet per hash bucket. `docs` must be in ascending id order.

    Hot edges are salted: only the first occurrence goes to the unsalted bucket. All occurrences go
    to a chunk-specific salted bucket, where the first acts as the source for the rest.
    """
    ids = docs["doc_id"].to_numpy()
    words = split_words(docs["text"])
    hashes = words.hashes()
    edges, rows, positions = hash_windows(hashes, words.bounds, k)
    indices = np.argsort(edges, kind="stable")
    indices = indices[is_new_value(edges[indices]) | is_new_value(rows[indices])]
    is_first = is_new_value(edges[indices])
    edge_number = np.cumsum(is_first)
    is_hot = np.bincount(edge_number)[edge_number] > _HOT_EDGE_THRESHOLD
    unsalted = indices[is_first | ~is_hot]
    indices = np.concatenate([unsalted, indices[is_hot]])

    # Bucket by a second hash, so adding buckets offsets the collision risk of a larger corpus.
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(hashes))])
    word_offsets = words.bounds[rows[indices]] + positions[indices]
    bucket = (prefix_sums[word_offsets + k] - prefix_sums[word_offsets]) % np.uint64(
        num_buckets
    )
    bucket[len(unsalted) :] += mix64(ids[:1]) % np.uint64(num_buckets)
    bucket = (bucket % np.uint64(num_buckets)).astype(np.int32)

    indices = indices[np.argsort(bucket)]
    bucket_ids, counts = np.unique(bucket, return_counts=True)
    offsets = counts_to_offsets(counts)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "count": counts.astype(np.int32),
            "lowest_id": np.full(len(bucket_ids), ids[0]),
            "edges": pack(edges[indices] >> np.uint64(8), offsets),
            "ids": pack((ids - ids[0]).view(np.uint64)[rows[indices]], offsets),
            "positions": pack(positions[indices], offsets),
        }
    )


def _find_shared_steps(packets: pa.Table) -> pa.Table:
    counts = packets["count"].to_numpy()
    edges = unpack(packets["edges"], counts)
    shared = np.flatnonzero(pd.Series(edges).duplicated(keep=False))
    base_ids = np.repeat(packets["lowest_id"].to_numpy(), counts)[shared]
    ids = unpack(packets["ids"], counts)[shared].view(np.int64) + base_ids
    order = np.lexsort((ids, edges[shared]))
    ids, shared = ids[order], shared[order]
    positions = unpack(packets["positions"], counts)[shared].astype(np.int32)

    is_source = is_new_value(edges[shared])
    source_indices = np.flatnonzero(is_source)[np.cumsum(is_source) - 1]
    # A matching span has a constant offset from its source, so its colour contribution is constant.
    colours = np.zeros(len(ids), np.uint64)
    offsets = (positions - positions[source_indices]).astype(np.uint64)
    np.add.at(colours, source_indices, mix64(mix64(ids) + offsets))
    return pa.table(
        {
            "doc_id": ids,
            "position": positions,
            "source_id": ids[source_indices],
            "source_position": positions[source_indices],
            "colour": pa.array(colours.view(np.int64), mask=~is_source),
        }
    )


def _compact_into_unitigs(edges: DataFrame) -> DataFrame:
    """Collect non-branching paths per `source_id` as `unitigs` of start position and edge count."""

    def select_endpoints(node: Column, flag_name: str) -> DataFrame:
        return edges.select(
            "source_id", "colour", node.alias("node"), F.lit(True).alias(flag_name)
        )

    position = F.col("source_position")
    outgoing = select_endpoints(position, "leaves")
    incoming = select_endpoints(position + 1, "enters")
    nodes = outgoing.join(incoming, ["source_id", "colour", "node"], "full_outer")
    junctions = nodes.where("leaves IS NULL OR enters IS NULL")
    next_junction = F.lead("node").over(
        Window.partitionBy("source_id").orderBy("colour", "node")
    )
    return (
        junctions.withColumn("edges", next_junction - F.col("node"))
        .where("leaves")
        .groupBy("source_id")
        .agg(
            F.collect_set(F.struct(F.col("node").alias("position"), "edges")).alias(
                "unitigs"
            )
        )
    )


def _digest_unitig(words: list[bytes], position: int, edges: int, k: int) -> bytes:
    span_text = b" ".join(words[position : position + edges + k - 1])
    return hashlib.blake2b(span_text, digest_size=16).digest()


def _with_digests(sources: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Return one row per unitig with the `digest` of its words in the source document."""

    def compute_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, unitigs in batch.itertuples(index=False):
                words = text.encode().split()
                for unitig in unitigs:
                    rows.append(
                        (doc_id, *unitig.values(), _digest_unitig(words, k=k, **unitig))
                    )
            yield pd.DataFrame(rows)

    source_docs = docs.join(sources.withColumnRenamed("source_id", "doc_id"), "doc_id")
    schema = "source_id long, source_position int, edges int, digest binary"
    return source_docs.mapInPandas(compute_digests, schema)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        texts = docs["text"].cast(pa.binary()).to_pylist()
        words = split_words(docs["text"])
        is_verified = np.zeros(len(words.codes), bool)
        for row, candidates in enumerate(docs["claims"].to_pylist()):
            doc_words = texts[row].split() if candidates else []
            for position, edges, digest in (
                candidate.values() for candidate in candidates or ()
            ):
                if _digest_unitig(doc_words, position, edges, k) == digest:
                    is_verified[words.bounds[row] + position :][:edges] = True

        # Only an edge's first occurrence per document was shuffled. Apply its result to the rest.
        windows = hash_windows(words.hashes(), words.bounds, k)
        word_offsets = words.bounds[windows.rows] + windows.positions
        doc_edge_keys = pd.Series(windows.hashes + mix64(windows.rows))
        is_duplicate = doc_edge_keys.isin(
            doc_edge_keys[is_verified[word_offsets]]
        ).to_numpy()
        rows, starts = windows.rows[is_duplicate], windows.positions[is_duplicate]

        spans = [[] for _ in texts]
        is_span_start = is_new_value(rows) | (np.diff(starts, prepend=0) > k)
        for row, start, last in zip(
            rows[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)],
        ):
            spans[row].append((int(start), int(last) + k))
        remaining = [
            _remove_word_spans(text, doc_spans) if doc_spans else text
            for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text": pa.array(remaining, pa.binary()).view(pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "removed": pa.array(spans, _SPANS_TYPE),
            }
        )


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace from a text."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    boundaries = [0, *offsets[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def run_substring_dedup(
    spark: SparkSession, source: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(read_corpus(spark, source), window_words)
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
