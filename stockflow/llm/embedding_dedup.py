"""Detect near-duplicate embeddings using an inverted index with product quantization (IVF-PQ).

Each vector is stored as a PQ code in its nearest inverted list. It probes that list and any other
whose boundary it is close to. Lookup tables give its approximate distance to the codes in a list,
and candidate pairs are then verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.corpus import deduplicate_by_key, read_corpus, workspace
from stockflow.llm.quantizer import NO_ANCHOR, IvfPqIndex, fit_index, l2_normalize
from stockflow.llm.tiles import replicate_into_tiles
from stockflow.llm.words import counts_to_offsets
from stockflow.operators.changelog import union_all
from stockflow.operators.graphs import connected_components, local_connected_components
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.session import Store, materialize

MIN_COSINE = 0.9
RECALL = 0.995
MAX_SAMPLE = 32_768
BLOCK_VECTORS = 4096

_SAMPLES_PER_LIST = 64
_MIN_SAMPLES_PER_LIST = 8
_MIN_DENSE_CLUSTER_SIZE = 256
_BATCH_SIZE = 512
# Tolerance for float32 rounding errors in the distance table lookups.
_MARGIN = 1e-3
_LINKS_SCHEMA = "vec_id long, n_links long, linked_to long"


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    max_sample: int = MAX_SAMPLE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link `embedding`s with cosine similarity of at least `min_cosine` and cluster them.

    Returns each `vec_id` with its `n_links`, its `component_id` (the lowest id in its connected
    component) and a `kept` flag that is true for that lowest id. There are no false positives. The
    index is trained on a sample of up to about `max_sample` vectors, then all vectors are indexed.
    Enough lists are probed to reach `recall` for pairs exactly at the threshold, and higher recall
    for closer pairs. Quantization loses no pairs, because each candidate's search radius is widened
    by its own quantization error. A `recall` of 1 therefore gives exact results.

    Lists are compared in tiles of `block_vectors` queries by `block_vectors` codes. Each tile
    returns link counts and a spanning forest instead of pairs. Links within a dense cluster of
    near-duplicates are counted without pairwise comparison.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Identical vectors are linked. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the greatest vector. Other columns are
    ignored. Empty input produces empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding")
    valid_vectors = vectors.filter(_is_valid_vector(F.col("embedding")))
    link_dfs = [
        spark.range(0).selectExpr("id AS vec_id", "id AS n_links", "id AS linked_to")
    ]
    with workspace(spark) as store:
        dim_counts = (
            valid_vectors.groupBy(F.size("embedding")).count().filter("count > 1")
        )
        for dim, n_vectors in dim_counts.collect():
            same_dim_vectors = valid_vectors.filter(F.size("embedding") == dim)
            index = _fit_index_on_sample(
                same_dim_vectors, n_vectors, min_cosine, recall, max_sample
            )
            index_bc = spark.sparkContext.broadcast(tuple(index))
            entries = store(_with_index_columns(same_dim_vectors, index_bc))
            link_dfs.append(_link_within_dense_clusters(entries))
            link_dfs.append(
                _link_within_inverted_lists(
                    entries, index_bc, min_cosine, block_vectors, store
                )
            )
        links = store(union_all(link_dfs))
        link_counts = materialize(
            links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        )
        components = connected_components(
            links.select("vec_id", "linked_to").toDF("a", "b")
        )

    component_id = F.coalesce("component", "vec_id")
    return (
        vectors.join(link_counts, "vec_id", "left")
        .join(components.toDF("vec_id", "component"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )


def measure_recall(
    vectors: DataFrame,
    duplicates: DataFrame,
    min_cosine: float = MIN_COSINE,
    sample_every: int = 50,
) -> float:
    """Return the fraction of true links found in `duplicates`, for ids divisible by `sample_every`.

    The ground truth is a tiled brute-force comparison of those vectors against all vectors.
    Returns 1 if there are no true links.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["kind"])
        candidates = tile.filter(pc.invert(tile["kind"]))
        unit_vectors = l2_normalize(_to_matrix(candidates["embedding"]))
        ids = candidates["vec_id"].to_numpy()
        counts = []
        for batch in queries.combine_chunks().to_batches(_BATCH_SIZE):
            is_match = (
                l2_normalize(_to_matrix(batch["embedding"])) @ unit_vectors.T
                >= min_cosine
            )
            counts.append(
                (is_match & (batch["vec_id"].to_numpy()[:, None] != ids)).sum()
            )
        return pa.table({"n_links": counts})

    is_query = F.col("vec_id") % sample_every == 0
    deduplicated = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    tile_input = deduplicated.filter(_is_valid_vector(F.col("embedding"))).select(
        "*",
        F.size("embedding").alias("group"),
        F.explode(F.array_distinct(F.array(is_query, F.lit(False)))).alias("kind"),
        F.lit(1 / BLOCK_VECTORS).alias("weight"),
    )
    with workspace(vectors.sparkSession) as store:
        tiles = replicate_into_tiles(
            tile_input, "vec_id", lambda left, right: left != right, store
        )
        counts = tiles.groupBy("tile").applyInArrow(count_links, "n_links long")
        n_true_links = counts.agg(F.sum("n_links")).first()[0]
    n_found_links = duplicates.filter(is_query).agg(F.sum("n_links")).first()[0]
    return n_found_links / n_true_links if n_true_links else 1.0


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _fit_index_on_sample(
    vectors: DataFrame,
    n_vectors: int,
    min_cosine: float,
    recall: float,
    max_sample: int,
) -> IvfPqIndex:
    n_lists = math.ceil(math.sqrt(n_vectors) / 2)
    sample_size = min(n_lists * _SAMPLES_PER_LIST, max_sample)
    id_hash = F.xxhash64("vec_id")
    prefiltered = vectors.filter(
        F.pmod(id_hash, n_vectors) < 2 * sample_size + _SAMPLES_PER_LIST
    )
    sample = l2_normalize(
        _to_matrix(
            prefiltered.orderBy(id_hash).limit(sample_size).toArrow()["embedding"]
        )
    )
    n_lists = min(n_lists, math.ceil(len(sample) / _MIN_SAMPLES_PER_LIST))
    min_cluster_size = max(
        _MIN_DENSE_CLUSTER_SIZE * len(sample) / n_vectors, _MIN_SAMPLES_PER_LIST
    )
    return fit_index(sample, n_lists, min_cosine, recall, min_cluster_size)


def _with_index_columns(vectors: DataFrame, index_bc: Broadcast) -> DataFrame:
    """Add the IVF-PQ index columns to each vector.

    These are `home` (assigned list), `visits` (other probed lists), `code` (PQ code), `error`
    (quantization error) and `anchor` (dense cluster id).
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = IvfPqIndex(*index_bc.value)
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(_BATCH_SIZE):
                unit_vectors = l2_normalize(_to_matrix(sub_batch["embedding"]))
                list_ids = index.home_lists(unit_vectors)
                is_probed = index.probed_lists(unit_vectors, list_ids)
                probed_ids = np.nonzero(is_probed)[1].astype(np.int32)
                probed_lists = pa.ListArray.from_arrays(
                    counts_to_offsets(is_probed.sum(axis=1)), probed_ids
                )
                codes, errors = index.encode(unit_vectors, list_ids)
                index_columns = [
                    list_ids,
                    probed_lists,
                    list(map(bytes, codes)),
                    errors,
                    index.anchor_of(unit_vectors),
                ]
                yield pa.record_batch(
                    [*sub_batch.columns, *index_columns], names=field_names
                )

    fields = [
        *vectors.dtypes,
        ("home", "int"),
        ("visits", "array<int>"),
        ("code", "binary"),
    ]
    fields += [("error", "float"), ("anchor", "int")]
    field_names = [name for name, _ in fields]
    return vectors.mapInArrow(encode_batches, ", ".join(map(" ".join, fields)))


def _link_within_dense_clusters(entries: DataFrame) -> DataFrame:
    members = entries.filter(F.col("anchor") != NO_ANCHOR)
    clusters = members.groupBy("anchor").agg(
        (F.count("*") - 1).alias("n_links"), F.min("vec_id").alias("linked_to")
    )
    return members.join(prepare_for_skew_join(clusters), "anchor").select(
        "vec_id", "n_links", "linked_to"
    )


def _link_within_inverted_lists(
    entries: DataFrame,
    index_bc: Broadcast,
    min_cosine: float,
    block_vectors: int,
    store: Store,
) -> DataFrame:
    def build_tile_input(
        group: Column, is_visitor: bool, *extra_columns: str
    ) -> DataFrame:
        return entries.select(
            "vec_id",
            "embedding",
            "home",
            group.alias("group"),
            F.struct(F.lit(is_visitor).alias("is_visitor"), "anchor").alias("kind"),
            F.lit(1 / block_vectors).alias("weight"),
            *extra_columns,
        )

    def should_compare(left: Column, right: Column) -> Column:
        in_same_cluster = (left.anchor == right.anchor) & (left.anchor != NO_ANCHOR)
        return ~(left.is_visitor & right.is_visitor) & ~in_same_cluster

    def search_tile(tile: pa.Table) -> pa.Table:
        # List members sort before probes from other lists, so a tile's low block always has codes.
        queries = tile.filter(tile["in_high"])
        encoded = tile.filter(tile["in_low"])
        return pa.Table.from_batches(
            _search_inverted_list(
                queries, encoded, IvfPqIndex(*index_bc.value), min_cosine
            )
        )

    members = build_tile_input(F.col("home"), False, "visits", "code", "error")
    probes = build_tile_input(F.explode("visits"), True)
    tiles = replicate_into_tiles(
        union_all([members, probes]), "vec_id", should_compare, store
    )
    return (
        tiles.drop("group", "kind", "weight")
        .groupBy("tile")
        .applyInArrow(search_tile, _LINKS_SCHEMA)
    )


def _search_inverted_list(
    queries: pa.Table, encoded: pa.Table, index: IvfPqIndex, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Match queries against codes from one list, yielding link counts and a spanning forest."""
    ids = encoded["vec_id"].to_numpy()
    unit_vectors = l2_normalize(_to_matrix(encoded["embedding"]))
    codes = np.frombuffer(b"".join(encoded["code"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    squared_radii = (
        math.sqrt(2 - 2 * min_cosine) + encoded["error"].to_numpy()[:, None]
    ) ** 2 + _MARGIN
    list_id = encoded["home"][0].as_py()
    probed_lists = encoded["visits"].combine_chunks()
    # A pair is compared twice if the vectors probe each other's lists or share a block.
    is_compared_twice = np.zeros((len(ids), len(index.centroids)), bool)
    is_compared_twice[
        pc.list_parent_indices(probed_lists).to_numpy(),
        probed_lists.flatten().to_numpy(),
    ] = True
    is_compared_twice[:, list_id] = encoded["in_high"].to_numpy()

    for batch in queries.combine_chunks().to_batches(_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = l2_normalize(_to_matrix(batch["embedding"]))
        is_candidate = (
            index.coded_distances(query_vectors, list_id, codes) <= squared_radii
        )
        is_candidate &= (query_ids < ids[:, None]) | ~is_compared_twice[
            :, batch["home"].to_numpy()
        ]
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_match = unit_vectors[rows] @ query_vectors[columns].T >= min_cosine
        row_idx, column_idx = np.nonzero(is_candidate[np.ix_(rows, columns)] & is_match)
        endpoints = ids[rows[row_idx]], query_ids[columns[column_idx]]
        nodes, roots = local_connected_components(*endpoints)
        _, counts = np.unique(np.concatenate(endpoints), return_counts=True)
        yield pa.record_batch({"vec_id": nodes, "n_links": counts, "linked_to": roots})


def run_embedding_dedup(
    spark: SparkSession,
    source: str,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and flag one to keep per cluster."""
    return find_embedding_duplicates(
        read_corpus(spark, source, "embeddings"), min_cosine, recall
    )
