"""Mix sources to target weights using deterministic hash-threshold sampling.

Each source is repeated for as many full epochs as fit in its target size. The remainder is sampled
from documents whose hash is below a threshold. The threshold is found by building a histogram of
sizes by hash bucket and refining only the bucket where the budget is reached. Documents are never
sorted, and the sample for a smaller budget is always a subset of the sample for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.corpus import read_corpus, word_count, workspace
from stockflow.operators.changelog import union_all
from stockflow.operators.running import running, total
from stockflow.session import materialize

WEIGHT_CYCLE = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
BUCKETS = 1024

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weights = Callable[[DataFrame], DataFrame]


def cycling_weights(cycle: Sequence[float] = WEIGHT_CYCLE) -> Weights:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.col("source").isNull())
        ranked = running(flagged, [], ["is_null", "source"], rank=total(F.lit(1)))
        cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using `default` for unlisted sources."""
    source = F.col("source")
    cases = [
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include for each `share` of the corpus.

    The budget is that share of the total `size`, which defaults to the word count of `text`. It is
    allocated to sources by weight. Each source is capped at `max_epochs` times its own size, and
    the excess is redistributed by weight. Each source ends up within half a document of its
    `target`. Returns `doc_id`, `source`, `size`, `share`, `source_size`, `target` and `copies`.

    Every row is counted and returned. Rows with the same id and text have the same hash, so they
    are sampled together as one document. A null source is treated as its own source, null ids are
    allowed, and a null text has size 0. A source with zero size or weight has target 0 and no
    copies. Other columns are ignored. Empty input returns no rows.
    """
    doc_sizes = materialize(_select_size_and_hash(docs, size, seed))
    thresholds = _compute_sampling_thresholds(doc_sizes, weights, shares, max_epochs)
    columns = ["doc_id", "source", "size", "share", "source_size", "target", "copies"]
    return _with_copies(doc_sizes, thresholds).select(columns)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated as many times as `plan_mix` specifies."""
    with workspace(docs.sparkSession) as store:
        thresholds = _compute_sampling_thresholds(
            store(_select_size_and_hash(docs, size, seed)), weights, [share], max_epochs
        )
    hashed_docs = docs.select(
        "source", _sampling_hash(seed), F.struct("*").alias("row")
    )
    explode_copies = F.explode(F.array_repeat(F.lit(0), "copies"))
    return (
        _with_copies(hashed_docs, thresholds)
        .select("row", explode_copies)
        .select("row.*")
    )


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2).alias(
        "draw"
    )


def _select_size_and_hash(docs: DataFrame, size: Column | None, seed: int) -> DataFrame:
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    return docs.select("doc_id", "source", size.alias("size"), _sampling_hash(seed))


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    renamed = per_source.withColumnRenamed("source", "same_source")
    return df.join(renamed, F.col("source").eqNullSafe(F.col("same_source"))).drop(
        "same_source"
    )


def _with_copies(hashed_docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
    return _join_on_source(hashed_docs, thresholds).withColumn("copies", copies)


def _compute_target_sizes(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_epochs
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_size_per_weight = (
            (share * total_size - capped_size) / float(uncapped_weight)
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            target = F.least(cap, weight * size_per_weight)
            return sources.withColumns({"share": F.lit(float(share)), "target": target})
        size_per_weight = next_size_per_weight


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, weights: Weights, shares: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute full `epochs` and the hash `threshold` for one extra copy, per source and share."""
    with workspace(doc_sizes.sparkSession) as store:
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        sources = store(weights(store(totals)))
        targets = union_all(
            _compute_target_sizes(sources, share, max_epochs) for share in shares
        )
        epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast(
            "int"
        )
        # `range_size` is the total size in hash range [`low`, `high`]; `missing` is left to sample.
        ranges = targets.drop("weight").withColumns(
            {
                "epochs": epochs,
                "range_size": F.col("source_size"),
                "missing": F.col("target") - epochs * F.col("source_size"),
            }
        )
        is_unresolved = F.expr("low < high AND missing > 0")
        while not ranges.filter(is_unresolved).isEmpty():
            narrowed = _find_boundary_buckets(doc_sizes, ranges.filter(is_unresolved))
            ranges = store(ranges.filter(~is_unresolved).unionByName(narrowed))
        include_boundary = F.expr("missing > 0 AND 2 * missing >= range_size")
        threshold = F.col("low") + include_boundary.cast("int")
        budget_columns = ["source", "share", "source_size", "target", "epochs"]
        return materialize(ranges.select(*budget_columns, threshold.alias("threshold")))


def _find_boundary_buckets(doc_sizes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Narrow each hash range to the bucket where cumulative size reaches the remaining budget."""
    budget_columns = ["source", "share", "source_size", "target", "epochs", "missing"]
    bucket = F.expr(f"(draw - low) div ((high - low) div {BUCKETS} + 1)")
    histogram = (
        _join_on_source(doc_sizes, ranges)
        .filter("draw BETWEEN low AND high")
        .groupBy(*budget_columns, bucket.alias("bucket"))
        .agg(
            F.sum("size").alias("range_size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    running_size = F.sum("range_size").over(
        Window.partitionBy("source", "share").orderBy("bucket")
    )
    return (
        histogram.withColumn(
            "missing", F.col("missing") - (running_size - F.col("range_size"))
        )
        .filter("missing > 0 AND missing <= range_size")
        .drop("bucket")
    )


def run_source_mix(
    spark: SparkSession,
    source: str,
    weights: Sequence[float] = WEIGHT_CYCLE,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix."""
    plan = plan_mix(
        read_corpus(spark, source), cycling_weights(weights), [share], max_epochs
    )
    sampled_size = F.expr("size * copies").alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )
