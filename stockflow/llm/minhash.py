"""Near-duplicate detection using min-max hash LSH, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. The lowest id in each LSH bucket is its pivot, and buckets with the same pivot are merged into a
   candidate group. Every candidate pair shares a group, and each document belongs to only a few
   groups regardless of how many bands match.
3. Each task compares the members of a group, or one block of a large group, and returns a spanning
   forest.
4. The remaining pairs in large groups are resolved exactly with prefix filtering. Similar sets
   share one of their rarest shingles (Xiao, Wang, Lin and Yu, 2008), which prunes pairs that only
   share boilerplate. The rest are compared in tiles, skipping those that are already connected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.corpus import (
    limit_arrow_batch_bytes,
    deduplicate_by_key,
    read_corpus,
    workspace,
)
from stockflow.llm.shingles import band_keys, bands_needed, shingle_sets, similar_pairs
from stockflow.llm.tiles import replicate_into_tiles
from stockflow.llm.words import iter_chunk_slices, expand_run_lengths
from stockflow.operators.graphs import connected_components, local_connected_components
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.session import Store, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
MISS_RATE = 1e-6
BLOCK_DOCUMENTS = 256

# Documents with more shingles than this count proportionally more towards a block's capacity.
_TYPICAL_SHINGLE_COUNT = 2048
_FIRST_PASS_SPLIT = 6
_MAX_RANKED_SHINGLES = 500_000
_UNCONNECTED = ""

DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place
          FROM texts WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""


class _ComparisonConfig(NamedTuple):
    """Shingle width, similarity threshold and block size for comparing documents."""

    width: int
    percent: int
    block_documents: int

    def weight(self) -> Column:
        """Return the fraction of a block's capacity that a document uses."""
        relative_size = F.greatest(
            F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1.0)
        )
        return F.least(relative_size / self.block_documents, F.lit(0.5))

    def forests(self, tiles: DataFrame) -> DataFrame:
        """Return spanning forest edges (`a`, `b`) connecting the similar documents per `tile`."""

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            texts = tile["text"].combine_chunks()
            left, right = similar_pairs(shingle_sets(texts, self.width), self.percent)
            nodes, roots = local_connected_components(ids[left], ids[right])
            return pa.table({"a": roots[roots < nodes], "b": nodes[roots < nodes]})

        grouped = tiles.select("tile", "doc_id", "text").groupBy("tile")
        return grouped.applyInArrow(build_spanning_forest, "a long, b long")


def find_near_duplicates(
    docs: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group documents whose shingle sets have Jaccard similarity of at least `similarity_percent`.

    Returns `doc_id`, `n_shingles`, `component_id` (the lowest id in the connected component) and
    `kept` (true for that lowest id). There are no false positives. The number of bands is chosen to
    miss about `miss_rate` of the pairs exactly at the threshold, and far fewer above it.
    `block_documents` controls task size; buckets are never truncated.

    A text with fewer than `shingle_words` words forms one shingle, and long texts are not
    truncated. Null texts and texts without words match nothing. Rows with a null id are dropped,
    and rows with the same id are deduplicated, keeping the greatest text. Other columns are
    ignored. Empty input returns no rows.
    """
    docs = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    config = _ComparisonConfig(shingle_words, similarity_percent, block_documents)
    return _find_duplicate_groups(docs, config, miss_rate)


def drop_near_duplicates(
    docs: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one unchanged row per id kept by `find_near_duplicates`, plus all null-id rows."""
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    config = _ComparisonConfig(shingle_words, similarity_percent, BLOCK_DOCUMENTS)
    groups = _find_duplicate_groups(
        unique_docs.select(F.col("doc_id").cast("long"), "text"), config, MISS_RATE
    )
    duplicates = groups.where("NOT kept").select("doc_id")
    deduped = unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return deduped.union(docs.where(F.col("doc_id").isNull()))


def _find_duplicate_groups(
    docs: DataFrame, config: _ComparisonConfig, miss_rate: float
) -> DataFrame:
    if not 0 < config.percent <= 100:
        raise ValueError("similarity_percent must be from 1 to 100")
    limit_arrow_batch_bytes(docs.sparkSession)
    num_bands = bands_needed(config.percent / 100, miss_rate)
    with workspace(docs.sparkSession) as store:
        sketches = store(_compute_sketches(docs, config.width, num_bands))
        distinct_sets = store(
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
        )
        components = _find_components(docs, distinct_sets, config, store)
        digest_components = distinct_sets.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        ).select("digest", F.coalesce("component", "doc_id").alias("component"))
        component = F.coalesce("component", "doc_id")
        return materialize(
            sketches.join(digest_components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == F.col("doc_id")).alias("kept"),
            )
        )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield document ids and their shingle sets, one chunk at a time."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch["doc_id"][chunk].to_numpy(), shingle_sets(
                batch["text"][chunk], width
            )


def _compute_sketches(docs: DataFrame, width: int, num_bands: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_sets(batches, width):
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "bands": list(band_keys(sets, num_bands)),
                }
            )

    return docs.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def _find_components(
    docs: DataFrame, distinct_sets: DataFrame, config: _ComparisonConfig, store: Store
) -> DataFrame:
    """Find connected components among the documents that represent distinct shingle sets."""
    banded = distinct_sets.select(
        "doc_id", "n_shingles", F.explode("bands").alias("key")
    )
    candidates = store(
        _group_by_pivot(banded, F.lit(True)).withColumn("weight", config.weight())
    )
    texts = store(docs.join(candidates, "doc_id", "left_semi"))
    # This pass does not replicate documents across blocks, so smaller blocks add free parallelism.
    num_blocks = F.ceil(F.sum("weight") * _FIRST_PASS_SPLIT)
    block_counts = store(candidates.groupBy("group").agg(num_blocks.alias("blocks")))

    block = F.pmod(F.xxhash64("group", "doc_id"), F.col("blocks")).alias("block")
    blocks = candidates.join(block_counts, "group").withColumn(
        "tile", F.struct("group", block)
    )
    components = connected_components(config.forests(blocks.join(texts, "doc_id")))
    large_groups = block_counts.where("blocks > 1")
    if large_groups.isEmpty():
        return components

    large_group_texts = texts.join(
        candidates.join(large_groups, "group", "left_semi"), "doc_id", "left_semi"
    )
    remaining_edges = _find_remaining_edges(
        store(large_group_texts), components, config, store
    )
    return connected_components(remaining_edges.union(components.toDF("a", "b")))


def _group_by_pivot(entries: DataFrame, is_candidate: Column) -> DataFrame:
    """Return one row per document and `group`, the pivot (lowest id) of a shared `key`.

    `is_candidate` filters the entries and may reference `smallest`, the key's minimum set size.
    """
    buckets = entries.groupBy("key").agg(
        F.min("doc_id").alias("group"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("members"),
    )
    collisions = entries.join(
        prepare_for_skew_join(buckets.where("members > 1")), "key"
    )
    return (
        collisions.where(is_candidate)
        .select("group", "doc_id", "n_shingles")
        .distinct()
    )


def _find_remaining_edges(
    texts: DataFrame, components: DataFrame, config: _ComparisonConfig, store: Store
) -> DataFrame:
    """Return edges connecting all similar `texts` that are still in different `components`."""
    # Positional filter: if this is the rarest shingle two sets share, the overlap is at most `left`.
    min_union_size = F.col("n_shingles") + F.greatest(
        F.expr("smallest - left"), F.lit(0)
    )
    is_candidate = 100 * F.col("left") >= config.percent * min_union_size
    candidates = _group_by_pivot(
        store(_prefix_filter_shingles(texts, config)), is_candidate
    )
    members = store(
        candidates.withColumn("weight", config.weight()).join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
    )

    # Give each large component in a group its own `kind` to skip comparisons within it.
    component_weights = (
        members.dropna(subset="component").groupBy("group", "component").sum("weight")
    )
    large_components = component_weights.where(F.col("sum(weight)") >= 0.25).select(
        "group", "component", F.col("component").cast("string").alias("kind")
    )
    members = members.join(
        prepare_for_skew_join(large_components), ["group", "component"], "left"
    )
    members = store(members.fillna({"kind": _UNCONNECTED}))

    def should_compare(left_kind: Column, right_kind: Column) -> Column:
        return (left_kind != right_kind) | (left_kind == _UNCONNECTED)

    return config.forests(
        replicate_into_tiles(members, "doc_id", should_compare, store).join(
            texts, "doc_id"
        )
    )


def _most_frequent_shingles(texts: DataFrame, width: int) -> pd.Index:
    """Return the top `_MAX_RANKED_SHINGLES` shared shingles, in ascending document frequency."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _iter_shingle_sets(batches, width):
            keys, counts = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    counts = (
        texts.mapInArrow(count_shingles, "key long, count long")
        .groupBy("key")
        .sum("count")
    )
    most_frequent = counts.where(F.col("sum(count)") > 1).orderBy(
        F.desc("sum(count)"), "key"
    )
    return pd.Index(
        most_frequent.limit(_MAX_RANKED_SHINGLES).toArrow()["key"].to_numpy()[::-1]
    )


def _prefix_filter_shingles(texts: DataFrame, config: _ComparisonConfig) -> DataFrame:
    """Return prefix shingles as `key`: those that could be a document's first shared with a match.

    Any global shingle order gives exact results. Sorting frequent ones last keeps buckets small.
    """
    most_frequent = _most_frequent_shingles(texts, config.width)
    ranking = texts.sparkSession.sparkContext.broadcast(most_frequent)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_sets(batches, config.width):
            sizes = np.array([len(shingles) for shingles in sets])
            rows, positions = expand_run_lengths(sizes)
            keys = np.concatenate(sets).view(np.int64)
            keys = keys[np.lexsort((ranking.value.get_indexer(keys), rows))]
            remaining = sizes[rows] - positions
            entries = {
                "doc_id": ids[rows],
                "n_shingles": sizes[rows],
                "key": keys,
                "left": remaining,
            }
            yield pa.record_batch(entries).filter(
                100 * remaining >= config.percent * sizes[rows]
            )

    return texts.mapInArrow(
        extract_prefixes, "doc_id long, n_shingles long, key long, left long"
    )


def run_minhash_dedup(
    spark: SparkSession, source: str, similarity_percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicates(read_corpus(spark, source), similarity_percent)
