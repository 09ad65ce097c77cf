"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the session, the previous stage's output, and the source directory. Its result is
written to Parquet and read back, so upstream stages are never recomputed. Every stage processes
the full text, passes extra columns through, and returns an empty output for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.corpus import read_corpus
from stockflow.llm.decontamination import decontaminate
from stockflow.llm.language import fit_language_model, filter_by_language_score
from stockflow.llm.minhash import drop_near_duplicates
from stockflow.llm.mixing import cycling_weights, mix_sources
from stockflow.llm.sharding import shard_documents
from stockflow.session import new_temp_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the labelled languages.

    Null texts, texts without letters and texts with tied language scores are dropped. Nulls in
    other columns and duplicate rows have no effect. If no document is labelled, all texts with
    letters are kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Texts without words and rows with a null id are always kept. Rows that share an id are reduced
    to a single row with the maximum text value.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item.

    Each row is checked on its own text, regardless of id. Null and empty texts are kept.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled documents keep their id.

    A null source is treated as its own source, and a null text counts as zero words. Rows with the
    same id and text are sampled equally often. A source with no words contributes no rows.
    """
    return mix_sources(docs, cycling_weights())


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a slot in one of several balanced shards, co-locating duplicates if they fit.

    Every row is kept and gets a unique slot, even if it contains nulls. Existing `text_md5`,
    `size`, `shard` and `slot` columns are overwritten.
    """
    return shard_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Stages write to `<target>/<name>`, which must not exist yet. `target` defaults to a new path
    under the shared directory. Extra columns pass through, and empty input gives empty output.
    """
    target = target or new_temp_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_output = stage(spark, docs, sf_dir)
        stage_output.write.parquet(f"{target}/{name}")
        docs = spark.read.schema(stage_output.schema).parquet(f"{target}/{name}")
    return docs
