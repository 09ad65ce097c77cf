"""Corpus token counts, computed from an exact histogram of encoded document lengths.

The corpus is tokenized once. The histogram has one row per distinct length, so at most
sqrt(2 * total_tokens) rows, and all context limit statistics are derived from it.
"""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.corpus import limit_arrow_batch_bytes, read_corpus, text_or_empty
from stockflow.llm.encoders import Encoder, load_encoder
from stockflow.operators.running import running, total
from stockflow.session import materialize


def token_count(encoder: Encoder) -> Column:
    """Count the tokens in the `text` column without truncation. Null text counts as 0."""

    @F.arrow_udf("long")
    def encoded_length(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(encoder.encode(text.as_py())) for text in texts], pa.int64()
        )

    return encoded_length(text_or_empty())


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct length `n_tokens`, with its count `n_docs` and suffix sums.

    - `docs_longer`, `tokens_longer`: the number of longer documents and their total tokens.
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length.
    - `quantile`: the fraction of documents at or below this length.
    - `total_docs`, `total_tokens`: corpus-wide totals.

    Duplicate rows are counted. Null and empty texts have length 0, and long texts are encoded in
    full. Only `text` is read. Empty input returns an empty histogram.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    lengths = docs.select(token_count(encoder).alias("n_tokens"))
    bins = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    length, count = F.col("n_tokens"), F.col("n_docs")
    totals = bins.agg(F.sum(count), F.sum(count * length)).first()
    total_docs, total_tokens = (F.lit(value).cast("long") for value in totals)

    suffix_sums = running(
        bins.withColumn("longest_first", -length),
        [],
        ["longest_first"],
        docs_from_here=total(count),
        tokens_from_here=total(count * length),
    )
    docs_longer = F.col("docs_from_here") - count
    tokens_longer = F.col("tokens_from_here") - count * length
    return suffix_sums.select(
        length,
        count,
        docs_longer.alias("docs_longer"),
        tokens_longer.alias("tokens_longer"),
        (total_tokens - tokens_longer + length * docs_longer).alias("truncated_tokens"),
        ((total_docs - docs_longer) / total_docs).alias("quantile"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and remaining tokens for each `context_limit`.

    An empty histogram returns no rows.
    """
    limit = F.col("context_limit")
    # Suffix sums decrease with length, so the maximum belongs to the shortest truncated length.
    exceeds_limit = F.col("n_tokens") > limit
    long_doc_count = F.max(
        F.when(exceeds_limit, F.expr("docs_longer + n_docs")).otherwise(0)
    )
    long_doc_tokens = F.max(
        F.when(exceeds_limit, F.expr("tokens_longer + n_docs * n_tokens")).otherwise(0)
    )
    remaining_tokens = F.max("total_tokens") - long_doc_tokens + limit * long_doc_count
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            long_doc_count.alias("docs_cut"), remaining_tokens.alias("truncated_tokens")
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` whose cumulative document fraction reaches each `share`."""
    cumulative_docs = F.expr("total_docs - docs_longer")

    def probability_if_reached(probability: float) -> Column:
        numerator, denominator = (
            Fraction(probability).limit_denominator().as_integer_ratio()
        )
        return F.when(
            cumulative_docs * denominator >= F.col("total_docs") * numerator,
            float(probability),
        )

    reached = F.explode(
        F.array_compact(F.array(*map(probability_if_reached, probabilities)))
    )
    lengths = histogram.select(reached.alias("share"), "n_tokens")
    return lengths.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def run_token_counts(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the tokens in the corpus and report how many remain at each context limit."""
    return length_histogram(read_corpus(spark, source), load_encoder(spark, vocabulary))
