"""Test the token length histogram against per-document reference token counts."""

import math
import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from stockflow.llm.encoders import TOKENIZER_DIR_ENV_VAR, load_encoder
from stockflow.llm.token_counts import (
    length_histogram,
    length_quantiles,
    run_token_counts,
    truncated_totals,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_arrow_table

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|> </s>",
    *[" ".join(generate_words(n, n % 9)) for n in range(31)],
]


def vocabulary(filename: str) -> str:
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], filename))


def reference_token_counts(texts: list) -> list[int]:
    """Count tokens using the default vocabulary with a different tokenizer library."""
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [len(ids) for ids in tokenizer.encode_batch([text or "" for text in texts])]


def reference_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            lengths.count(limit),
            sum(n > limit for n in lengths),
            sum(n for n in lengths if n > limit),
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in sorted(set(lengths))
    ]


def test_token_counts_end_to_end(spark, small):
    texts = read_arrow_table(small, "documents")["text"].to_pylist()
    assert collect_sorted_rows(run_token_counts(spark, small)) == reference_histogram(
        reference_token_counts(texts)
    )


def test_histogram_truncated_totals_and_quantiles_handle_edge_case_rows(
    spark, tiny_slices
):
    lengths = sorted(reference_token_counts(TEXTS))
    docs = with_conflicting_columns(documents(spark, TEXTS))
    histogram = length_histogram(docs, load_encoder(spark))
    assert collect_sorted_rows(histogram) == reference_histogram(lengths)

    limits = range(max(lengths) + 2)
    assert collect_sorted_rows(truncated_totals(histogram, limits)) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    percentiles = [0, 10, 35, 50, 100]
    quantiles = length_quantiles(
        histogram, [percentile / 100 for percentile in percentiles]
    )
    assert sorted(collect_sorted_rows(quantiles)) == [
        (
            percentile / 100,
            lengths[max(math.ceil(percentile * len(lengths) / 100) - 1, 0)],
        )
        for percentile in percentiles
    ]


def test_loads_supported_tokenizer_formats_and_rejects_others(spark):
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary("piece_bpe_32k.model")
    )
    expected = {
        "byte_bpe_50k.json": reference_token_counts(TEXTS),
        "piece_bpe_32k.model": [len(sp_processor.encode(text or "")) for text in TEXTS],
    }
    for filename, lengths in expected.items():
        histogram = length_histogram(
            documents(spark, TEXTS), load_encoder(spark, vocabulary(filename))
        )
        assert collect_sorted_rows(histogram) == reference_histogram(lengths)
    with pytest.raises(ValueError, match="known kinds"):
        load_encoder(spark, "words.txt")


def test_long_texts_are_counted_without_truncation(spark):
    texts = [
        " ".join(generate_words(1, 100_000)),
        " " * 1_100_000 + "end",
        "ab" * 600_000,
    ]
    histogram = length_histogram(documents(spark, texts), load_encoder(spark))
    assert collect_sorted_rows(histogram) == reference_histogram(
        reference_token_counts(texts)
    )


def test_handles_empty_input(spark):
    histogram = length_histogram(documents(spark, []), load_encoder(spark))
    assert histogram.isEmpty()
    assert truncated_totals(histogram, [5]).isEmpty()
    assert length_quantiles(histogram, [0.5]).isEmpty()
