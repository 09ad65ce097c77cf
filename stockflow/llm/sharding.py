"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents are initially distributed by hash. Each
round proposes moving them to shards with more of their neighbours, and each shard accepts the
highest-gain moves that fit its capacity. Unlinked documents are then assigned to balance the load.

Executors run only built-in Spark functions. The data collected to the driver is bounded by the
number of shards.
"""

import heapq
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.corpus import constant_array, read_corpus, text_or_empty, workspace
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.session import Store, materialize

SHARDS = 24
MAX_ROUNDS = 12
SLACK = 0.05
RECORD_HEADER_BYTES = 8

# Documents are counted and assigned by hash bucket (lane) to avoid a global sort or collect.
_LANES = 256
_COPIES_PER_ROW = 4096


def plan_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    groups: Column | None = None,
    max_rounds: int = MAX_ROUNDS,
    slack: float = SLACK,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within it, in hash order.

    `groups` is an array of keys, and rows that share a key are linked. To link just two documents,
    give them a key of their own. By default, identical texts are linked. A row's `size` is the
    UTF-8 byte length of its text plus a header. Moves never push a shard above the mean size, so
    larger groups are split. A shard may exceed the mean by `slack` only if nearly all rows are
    linked.

    Returns every row with `text_md5` instead of `text`. Added columns overwrite those of the same
    name. Duplicate rows each get their own slot. Null texts are sized as empty, null keys create no
    links, and other nulls have no effect. A text larger than a shard is placed whole in one shard.
    Results are deterministic regardless of input partitioning. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    with workspace(docs.sparkSession) as store:
        nodes = store(_build_nodes(docs, F.array("text") if groups is None else groups))
        linked = store(_filter_linked_nodes(nodes))
        linked, loads = _assign_shards_greedily(linked, [0] * shards)
        total_size = nodes.agg(F.sum("size")).first()[0] or 0
        capacity = math.ceil(max(total_size, (1 + slack) * sum(loads)) / shards)
        linked, loads = _propagate_labels(linked, loads, capacity, max_rounds, store)

        nodes = store(
            nodes.drop("groups").join(linked.select("node", "shard"), "node", "left")
        )
        unlinked, _ = _assign_shards_greedily(nodes.filter("shard IS NULL"), loads)
        sharded = _with_slots(
            nodes.filter("shard IS NOT NULL").unionByName(unlinked), store
        )
        row = F.col("row")
        for name in ("size", "shard", "slot"):
            row = row.withField(name, F.col(name))
        return materialize(sharded.select(row.alias("row")).select("row.*"))


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, groups: Column | None = None
) -> DataFrame:
    """Return the output of `plan_shards` with the `text` column joined back in."""
    plan = plan_shards(docs, shards, groups)
    texts = docs.select(F.md5("text").alias("text_md5"), "text").dropna()
    sharded = plan.join(
        prepare_for_skew_join(texts.dropDuplicates(["text_md5"])), "text_md5", "left"
    )
    output_columns = {name.lower(): name for name in [*docs.columns, *plan.columns]}
    return sharded.select(
        [f"`{name.replace('`', '``')}`" for name in output_columns.values()]
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _build_nodes(docs: DataFrame, groups: Column) -> DataFrame:
    """Return each `row` with its `size`, its `groups` and a content-derived `node` id."""
    keys = F.array_distinct(
        F.transform(F.array_compact(groups), lambda key: F.xxhash64(key))
    )
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES
    row = F.struct("*").withField("text_md5", F.md5("text")).dropFields("text")
    first_values = [F.first(name).alias(name) for name in ("row", "size", "groups")]
    distinct_rows = (
        docs.select(row.alias("row"), size.alias("size"), keys.alias("groups"))
        .groupBy(F.md5(F.to_json("row")).alias("content"))
        .agg(F.count("*").alias("copies"), *first_values)
    )
    # Duplicates were counted before the shuffle. Explode them in blocks to spread them over tasks.
    last_index = F.col("copies") - 1
    block_starts = F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_ROW))
    copy_indices = F.sequence(
        "first", F.least(last_index, F.col("first") + _COPIES_PER_ROW - 1)
    )
    node_id = F.unhex(F.md5(F.concat_ws(":", "content", "copy")))
    return (
        distinct_rows.withColumn("first", F.explode(block_starts))
        .repartition("content", "first")
        .withColumn("copy", F.explode(copy_indices))
        .select(node_id.alias("node"), "row", "size", "groups")
    )


def _filter_linked_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have neighbours, keeping only the `groups` shared with other nodes."""
    members = nodes.select("node", "size", F.explode("groups").alias("group"))
    shared_groups = members.groupBy("group").count().filter("count > 1").select("group")
    linked = members.join(prepare_for_skew_join(shared_groups), "group")
    return linked.groupBy("node", "size").agg(F.collect_list("group").alias("groups"))


def _lane(num_buckets: int, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), F.lit(num_buckets)).cast("int")


def _assign_shards_greedily(
    nodes: DataFrame, loads: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Set each node's `shard` by assigning hash buckets, largest first, to the least loaded one."""
    shard_by_bucket = [0] * (len(loads) * _LANES)
    bucket = _lane(len(shard_by_bucket), "deal")
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    bucket_sizes = nodes.groupBy(bucket).agg(F.sum("size")).collect()
    for bucket_id, size in sorted(bucket_sizes, key=lambda row: (-row[1], row[0])):
        load, shard_by_bucket[bucket_id] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard_by_bucket[bucket_id]))
    assigned = nodes.withColumn(
        "shard", F.get(constant_array(shard_by_bucket, "int"), bucket)
    )
    return assigned, [load for load, _ in sorted(load_heap, key=lambda entry: entry[1])]


def _propagate_labels(
    nodes: DataFrame, loads: list[int], capacity: int, max_rounds: int, store: Store
) -> tuple[DataFrame, list[int]]:
    """Move nodes until convergence or `max_rounds`, and return them with the shard loads."""
    shards = range(len(loads))
    # A shard that rejected moves is not proposed again until its load decreases.
    load_limits = [capacity for _ in shards]
    for round_index in range(max_rounds):
        has_capacity = constant_array(
            [loads[shard] < load_limits[shard] for shard in shards], "boolean"
        )
        proposals = store(_propose_moves(nodes, has_capacity, round_index))
        if proposals.filter("wish IS NOT NULL").isEmpty():
            break
        nodes, loads, full_shards = _apply_moves_within_quotas(
            proposals, [max(capacity, load) for load in loads]
        )
        load_limits = [
            loads[shard] if shard in full_shards else load_limits[shard]
            for shard in shards
        ]
    return nodes, loads


def _propose_moves(
    nodes: DataFrame, has_capacity: Column, round_index: int
) -> DataFrame:
    """Add each node's highest-gain target shard as `wish`, along with the move's `priority`.

    Each group proposes a single target: the shard with spare capacity that holds the most members.
    This prevents neighbours from swapping shards. Edges are counted per group, never materialised.
    """
    members = nodes.select("node", "size", "shard", F.explode("groups").alias("group"))
    score = F.struct("count", F.xxhash64(F.lit(round_index), "group", "shard"))
    groups = (
        members.groupBy("group", "shard")
        .count()
        .groupBy("group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shard", "count"))).alias(
                "counts"
            ),
            F.max_by("shard", F.when(F.get(has_capacity, "shard"), score)).alias(
                "invitation"
            ),
        )
    )
    nodes = (
        members.join(prepare_for_skew_join(groups), "group")
        .groupBy("node", "size", "shard")
        .agg(F.collect_list(F.struct("group", "counts", "invitation")).alias("seen"))
    )

    def count_members(shard: Column) -> Column:
        counts = F.transform(
            "seen", lambda group: F.try_element_at(group.counts, shard)
        )
        return F.aggregate(
            F.array_compact(counts), F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    def score_move(shard: Column) -> Column:
        gain = count_members(shard) - (count_members(F.col("shard")) - F.size("seen"))
        return F.struct(gain.alias("gain"), shard.alias("shard"))

    targets = F.filter(
        F.array_distinct("seen.invitation"), lambda target: target != F.col("shard")
    )
    has_gain = F.col("best.gain") > 0
    priority = F.floor(F.log2("best.gain")).cast("int") * _LANES + _lane(
        _LANES, f"round {round_index}"
    )
    return nodes.withColumn(
        "best", F.array_max(F.transform(targets, score_move))
    ).select(
        "node",
        "size",
        "shard",
        F.col("seen.group").alias("groups"),
        F.when(has_gain, F.col("best.shard")).alias("wish"),
        F.when(has_gain, priority).alias("priority"),
    )


def _apply_moves_within_quotas(
    proposals: DataFrame, quotas: Sequence[int]
) -> tuple[DataFrame, list[int], set[int]]:
    """Apply moves within the quotas; return the nodes, new loads and shards that rejected moves.

    All moves are accepted initially so that full shards can exchange nodes. A shard over its quota
    then rejects its lowest-priority incoming moves, which may in turn overload their source shards.
    """
    shards = range(len(quotas))
    cutoffs: dict[int, int] = {}
    while True:
        cutoff = F.get(
            constant_array([cutoffs.get(shard, -1) for shard in shards], "int"), "wish"
        )
        is_accepted = F.col("priority") > cutoff
        new_shard = F.when(is_accepted, F.col("wish")).otherwise(F.col("shard"))
        nodes = proposals.select("node", "size", "groups", new_shard.alias("shard"))
        sizes = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
        loads = [sizes.get(shard, 0) for shard in shards]
        excess = [load - quota for load, quota in zip(loads, quotas)]
        if max(excess) <= 0:
            return nodes, loads, set(cutoffs)
        incoming = proposals.filter(is_accepted).groupBy("wish", "priority").sum("size")
        rejected_size = F.sum("sum(size)").over(
            Window.partitionBy("wish").orderBy("priority")
        )
        covers_excess = rejected_size >= F.get(constant_array(excess, "long"), "wish")
        candidate_cutoffs = incoming.withColumn("is_enough", covers_excess).filter(
            "is_enough"
        )
        min_cutoffs = candidate_cutoffs.groupBy("wish").agg(F.min("priority")).collect()
        cutoffs |= {
            shard: priority for shard, priority in min_cutoffs if excess[shard] > 0
        }


def _with_slots(nodes: DataFrame, store: Store) -> DataFrame:
    """Assign slots within each shard by numbering hash buckets in parallel from running offsets."""
    bucketed = nodes.withColumn("lane", _lane(_LANES, "slot"))
    end_offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    counts = bucketed.groupBy("shard", "lane").count()
    offsets = store(
        counts.select("shard", "lane", (end_offset - F.col("count")).alias("first"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("node")
    )
    return bucketed.join(offsets, ["shard", "lane"]).withColumn(
        "slot", F.col("first") + row_number - 1
    )


def run_sharding(spark: SparkSession, source: str, shards: int = SHARDS) -> DataFrame:
    """Assign documents to evenly sized shards, co-locating duplicates where capacity allows."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    plan = plan_shards(
        read_corpus(spark, source).select("doc_id", "text", checksum), shards
    )
    return plan.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
