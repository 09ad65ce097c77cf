"""Test language identification on held-out documents and synthetic languages."""

import zlib

import pytest
from pyspark.sql import functions as F

from stockflow.llm.corpus import read_corpus
from stockflow.llm.language import (
    fit_language_model,
    is_held_out,
    filter_by_language_score,
    run_language_id,
    with_language,
)
from tests.llm.support import documents, create_df, with_conflicting_columns
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("kala kalama mala rorot both", "aa"),
        ("rotor torro orrot otto both", "bb"),
    ]
    return fit_language_model(
        create_df(spark, [*rows, rows[0], (None, "cc"), ("zzz", None)], LABELLED_SCHEMA)
    )


def collect_predictions(spark, model, texts) -> list[tuple]:
    predictions = with_language(
        with_conflicting_columns(documents(spark, texts)), model
    )
    return [(row.lang_pred, row.score) for row in predictions.collect()]


def test_held_out_accuracy(spark, medium):
    rows = (
        run_language_id(spark, medium)
        .join(read_corpus(spark, medium), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, small, tmp_path):
    masked_columns = {
        "lang": F.when(is_held_out(), "xx").otherwise(F.col("lang")),
        "source": F.lit(""),
    }
    docs = read_corpus(spark, small).withColumns(masked_columns).repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        run_language_id(spark, str(tmp_path))
    ) == collect_sorted_rows(run_language_id(spark, small))


def test_backs_off_to_ngrams_only_for_unknown_words(spark, model):
    texts = ["ROROT!", "rotors", "kalamala", "qqmqq", "qqtoqq", "otto " * 300_000]
    actual = [language for language, _ in collect_predictions(spark, model, texts)]
    assert actual == ["aa", "bb", "aa", "aa", "bb", "bb"]


def test_handles_ties_unknown_scripts_and_texts_without_letters(spark, model):
    texts = ["both", "漢字", None, "", "12 34 !", "́"]
    assert collect_predictions(spark, model, texts) == [
        ("aa", 0.5),
        ("aa", 0.0),
        *[("und", 0.0)] * 4,
    ]


def test_mixed_language_score_reflects_dominant_language_share(spark, model):
    texts = ["kala " * 50 + "otto " * count for count in (0, 5, 45)]
    scores = [score for _, score in collect_predictions(spark, model, texts)]
    assert scores == pytest.approx([1, 50 / 55, 50 / 95 * 1024 / 1025])
    assert filter_by_language_score(documents(spark, texts), model).count() == 2


def test_filter_drops_only_rejected_rows(spark, model):
    rows = [(1, "kala"), (1, "kala"), (None, "otto"), (2, "漢字"), (3, None), (4, "42")]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    assert filter_by_language_score(docs, model).collect() == docs.collect()[:3]


def test_model_size_respects_max_entries(spark, small):
    tables = fit_language_model(read_corpus(spark, small), max_entries=2400).tables
    assert 0 < sum(len(gains) for *_, gains in tables.values()) <= 2400


def test_handles_empty_inputs(spark, model):
    empty_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert collect_predictions(spark, empty_model, ["kala"]) == [("und", 0.0)]
    assert (
        filter_by_language_score(documents(spark, ["kala", "42"]), empty_model).count()
        == 1
    )
    assert collect_predictions(spark, model, []) == []
