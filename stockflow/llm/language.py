"""Word-based language identification with backoff to progressively shorter character n-grams.

Follows Jauhiainen, Linden and Jauhiainen (2016). A word in any language's vocabulary is scored by
its log frequency in each language. An out-of-vocabulary word is scored by its longest known
n-grams.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.corpus import (
    normalize_text,
    limit_arrow_batch_bytes,
    read_corpus,
    text_or_empty,
    workspace,
)
from stockflow.llm.words import (
    CHUNK_BYTES,
    counts_to_offsets,
    iter_chunk_slices,
    mix64,
    split_words,
    expand_run_lengths,
    hash_windows,
)

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2_000
MAX_ENTRIES = 4_000_000
MIN_SCORE = 0.65
FOLDS = 5

_LETTERS = r"\p{L}\p{M}"
_WHOLE_WORD = 0
_NGRAM_SIZES = (5, 4, 3, 2, 1)
# Smoothing: an unseen feature counts as this many times rarer than the rarest a model can store.
_UNSEEN_DISCOUNT = 4


class LanguageModel(NamedTuple):
    """The trained `languages`, with a sparse gain table for whole words and for each n-gram size.

    A gain is a feature's log frequency in a language minus that of an unseen feature. Each table
    is a tuple of (feature index, entry offsets, language id per entry, gain per entry).
    """

    languages: list[str]
    tables: dict[int, tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray]]


def fit_language_model(
    training_docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_entries: int = MAX_ENTRIES,
) -> LanguageModel:
    """Train a model on the `text` and `lang` of about `documents_per_language` rows per language.

    Rows are sampled by text hash, and duplicate texts count once. Rows with a null in either
    column, or with no letters, contribute no features. Each language's features are pruned at a
    minimum relative frequency that guarantees at most `max_entries` entries in the whole model.
    """
    training_docs = training_docs.select("lang", "text").where(
        F.col("lang").isNotNull()
    )
    with workspace(training_docs.sparkSession) as store:
        doc_counts = store(
            training_docs.groupBy("lang").agg(F.count("*").alias("n_docs"))
        )
        is_sampled = (
            F.pmod(F.xxhash64("text"), F.col("n_docs")) < documents_per_language
        )
        sample = (
            training_docs.join(doc_counts, "lang")
            .where(is_sampled)
            .select("lang", "text")
            .distinct()
        )
        word_counts = (
            sample.select(
                "lang", F.explode(F.split(normalize_text(_LETTERS), " ")).alias("word")
            )
            .where("word <> ''")
            .groupBy("lang", "word")
            .count()
        )
        feature_counts = store(_feature_counts(word_counts))
        totals = store(
            feature_counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
        )
        min_frequency = doc_counts.count() * (len(_NGRAM_SIZES) + 1) / max_entries
        frequent_features = feature_counts.join(totals, ["lang", "size"]).where(
            F.expr("count / total") >= min_frequency
        )
        entries = frequent_features.toArrow().to_pandas()

    languages = sorted(set(entries["lang"]))
    tables = {
        size: _build_gain_table(rows, size, languages, min_frequency)
        for size, rows in entries.groupby("size")
    }
    return LanguageModel(languages, tables)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on each row's full `text`.

    The score is the product of the language's posterior probability, its share of the evidence
    (purity) and the fraction of words that provide any evidence (coverage). An even mix of two
    languages therefore scores about 0.5, and text in an unknown script scores 0. Ties go to the
    first language in code point order. Text that is null or has no letters gets 'und' with score
    0, as does all text if the model is empty. All rows are preserved, including duplicates, as are
    all columns other than the two being written. Empty input produces empty output.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    labels = model.languages or [UNDETERMINED]
    tables_bc = docs.sparkSession.sparkContext.broadcast(model.tables)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        language_ids = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        # Shrink chunks for large models: each distinct word in a chunk needs one gain per language.
        for chunk in iter_chunk_slices(texts, CHUNK_BYTES * 16 // max(len(labels), 16)):
            language_ids[chunk], scores[chunk] = _predict(
                texts[chunk], tables_bc.value, len(labels)
            )
        columns = [pa.array(labels).take(language_ids), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    prediction = F.col("lang_pred")
    return docs.withColumn(
        "lang_pred", predict_language(normalize_text(_LETTERS))
    ).withColumns(
        {
            "lang_pred": F.when(_has_letter(), prediction.lang_pred).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction.score).otherwise(0.0),
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose predicted language scores at least `min_score`.

    Texts with no letters are always dropped. If the model is empty, all other rows are kept.
    """
    docs = docs.where(_has_letter())
    if not model.languages:
        return docs
    scored = with_language(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("score") >= min_score).select("row.*")


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _feature_counts(word_counts: DataFrame) -> DataFrame:
    """Count each word and character n-gram per language. Spaces mark word boundaries in n-grams."""

    def tag_with_size(size: int, features: Column) -> Column:
        return F.struct(F.lit(size).alias("size"), features.alias("features"))

    def extract_ngrams(size: int) -> Column:
        padding = F.lit(" " if size > 1 else "")
        ngram_pattern = F.lit(f"(?=(.{{{size}}})).")
        return tag_with_size(
            size,
            F.regexp_extract_all(F.concat(padding, "word", padding), ngram_pattern),
        )

    feature_groups = F.array(
        tag_with_size(_WHOLE_WORD, F.array("word")), *map(extract_ngrams, _NGRAM_SIZES)
    )
    return (
        word_counts.select("lang", "count", F.inline(feature_groups))
        .select("lang", "count", "size", F.explode("features").alias("feature"))
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _build_gain_table(
    entries: pd.DataFrame, size: int, languages: list[str], min_frequency: float
) -> tuple:
    features = pa.array(entries["feature"].tolist(), pa.string())
    if size == _WHOLE_WORD:
        keys = split_words(features).hashes()
    else:
        keys = hash_windows(*_hash_code_points(features), size).hashes
    language_ids = pd.Index(languages).get_indexer(entries["lang"])
    unseen_frequency = max(min_frequency, 1 / entries["total"].max()) / _UNSEEN_DISCOUNT
    gains = np.log((entries["count"] / entries["total"]).to_numpy() / unseen_frequency)
    order = np.lexsort((language_ids, keys))
    unique_keys, counts = np.unique(keys, return_counts=True)
    return (
        pd.Index(unique_keys),
        counts_to_offsets(counts),
        language_ids[order].astype(np.int32),
        gains[order],
    )


def _hash_code_points(
    strings: pa.Array, padding: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each string in `padding` and return the code point hashes and per-string offsets."""
    joined = "".join(
        f"{padding}{s}{padding}" for s in strings.to_numpy(zero_copy_only=False)
    )
    lengths = pc.utf8_length(strings).to_numpy() + 2 * len(padding)
    return mix64(np.frombuffer(joined.encode("utf-32-le"), "<u4")), counts_to_offsets(
        lengths
    )


def _predict(
    texts: pa.Array, tables: dict, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted language id and confidence score for each text."""
    words = split_words(texts)
    gains = _word_gains(words.vocabulary, tables, n_languages)
    lengths = np.diff(words.bounds)
    rows, _ = expand_run_lengths(lengths)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, word_values[words.codes], len(texts))

    total_gains = np.stack(
        [sum_per_text(language_gains) for language_gains in gains.T], axis=1
    )
    posterior = 1 / np.exp(total_gains - total_gains.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    coverage = sum_per_text(gains.any(axis=1)) / np.maximum(lengths, 1)

    # Gain lost under the top language and under the runner-up, relative to each word's best language.
    top_loss = np.maximum(sum_per_text(gains.max(axis=1)) - total_gains.max(axis=1), 0)
    runner_up_gain = np.sort(total_gains, axis=1)[:, -min(2, n_languages)]
    runner_up_loss = total_gains.max(axis=1) - runner_up_gain + top_loss
    purity = 1 - top_loss / np.maximum(runner_up_loss + top_loss, 1e-9)
    return total_gains.argmax(axis=1), posterior * purity * coverage


def _word_gains(vocabulary: pa.Array, tables: dict, n_languages: int) -> np.ndarray:
    """Return each word's mean gain per language at the first backoff level with a known feature."""
    gains = np.zeros((len(vocabulary), n_languages))
    unmatched = np.arange(len(vocabulary))
    for size in (size for size in (_WHOLE_WORD, *_NGRAM_SIZES) if size in tables):
        words = vocabulary.take(unmatched)
        if size == _WHOLE_WORD:
            keys = split_words(words).hashes()
            word_ids = np.arange(len(words))
        else:
            keys, word_ids, _ = hash_windows(
                *_hash_code_points(words, " " if size > 1 else ""), size
            )
        index, offsets, language_ids, entry_gains = tables[size]
        feature_ids = index.get_indexer(keys)
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        hit_counts = np.bincount(word_ids, minlength=len(words))
        hit_ids, positions = expand_run_lengths(
            offsets[feature_ids + 1] - offsets[feature_ids]
        )
        entry_ids = offsets[feature_ids][hit_ids] + positions
        entry_word_ids = word_ids[hit_ids]
        flat_idx = unmatched[entry_word_ids] * n_languages + language_ids[entry_ids]
        np.add.at(
            gains.reshape(-1),
            flat_idx,
            entry_gains[entry_ids] / hit_counts[entry_word_ids],
        )
        unmatched = unmatched[hit_counts == 0]
    return gains


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy.

    The result is null for a null `doc_id`, which excludes the document from both holdout and
    training.
    """
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def run_language_id(
    spark: SparkSession,
    source: str,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_corpus(spark, source)
    model = fit_language_model(docs.where(~is_held_out()), documents_per_language)
    held_out = is_held_out().alias("held_out")
    return with_language(docs, model).select("doc_id", held_out, "lang_pred", "score")
