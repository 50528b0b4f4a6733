"""Test language identification on held-out documents and on mixtures with known proportions."""

import pytest

from qxbook.llm import queries
from qxbook.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    return fit_language_model(
        make_documents_df(spark, [*rows, (None, None, "west"), (1, "unlabelled", None)])
    )


def predict_languages(spark, model, texts, partitions=3):
    predictions = collect_dicts(
        identify_languages(
            make_documents_df(spark, enumerate(texts), partitions), model
        )
    )
    return sorted(predictions, key=lambda row: row["doc_id"])


def test_held_out_accuracy(spark, samples):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_rows(samples, "documents", "sf0.01")
    }
    predictions = collect_dicts(
        queries.language_mixtures(spark, str(samples / "sf0.01"))
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        0.2 < len(is_correct) / len(predictions) < 0.3
        and sum(is_correct) / len(is_correct) > 0.98
    )


def test_recovers_mixture_proportions_and_ignores_single_foreign_word(spark, model):
    mixtures = [
        {"north": 140, "south": 60},
        {"east": 100, "south": 60, "north": 40},
        {"south": 199, "north": 1},
        {"east": 150_000, "north": 50_000},
    ]
    texts = [
        " ".join(
            generate_text(99, num_words, lang) for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    for row, mixture in zip(predict_languages(spark, model, texts), mixtures):
        expected = {
            lang: num_words / sum(mixture.values())
            for lang, num_words in mixture.items()
            if num_words > 1
        }
        assert dict(row["mixture"]) == pytest.approx(expected, abs=0.03)
        assert row["lang_pred"] == next(iter(mixture))
        assert row["score"] == pytest.approx(expected[row["lang_pred"]], abs=0.03)


def test_text_without_letters_is_undetermined_regardless_of_partitioning(spark, model):
    texts = [None, "ska", "", "12 + 3 € …", "ТУ ДА", "\n", "la", ""]
    predictions = predict_languages(spark, model, texts, partitions=1)
    assert [
        row["lang_pred"] for row in predictions
    ] == "und north und und east und south und".split()
    assert all(
        row["score"] == 0 and not row["mixture"]
        for row in predictions
        if row["lang_pred"] == "und"
    )
    assert predictions == predict_languages(spark, model, texts, partitions=8)


def test_filter_preserves_rows_with_dominant_language(spark, model):
    rows = [
        (None, generate_text(1), None),
        (2, generate_text(2), "south"),
        (2, generate_text(2), "south"),
        (3, "1 2 3", "north"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert (
        collect_sorted_tuples(filter_by_language_confidence(docs_df, model))
        == collect_sorted_tuples(docs_df)[:3]
    )


def test_filter_requires_clear_majority_language(spark, model):
    mixtures = [
        {"north": 200},
        {"south": 190, "east": 10},
        {"north": 140, "east": 60},
        {"north": 100, "south": 100},
        {"east": 80, "south": 60, "north": 60},
    ]
    texts = [
        " ".join(
            generate_text(99, num_words, lang) for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    filtered_df = filter_by_language_confidence(
        make_documents_df(spark, enumerate(texts)), model
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(0,), (1,), (2,)]


def test_filter_drops_languages_unseen_in_training(spark):
    north_only_model = fit_language_model(
        make_documents_df(spark, [(n, generate_text(n), "north") for n in range(10)])
    )
    texts = [generate_text(99, 200, lang) for lang in ("south", "north", "east")]
    filtered_df = filter_by_language_confidence(
        make_documents_df(spark, enumerate([*texts, "", None]), 1), north_only_model
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,)]


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_documents_df(
            spark, [(1, generate_text(1), "b"), (2, generate_text(1), "a")]
        )
    )
    (row,) = predict_languages(spark, tied_model, [generate_text(2)])
    assert (row["lang_pred"], row["score"]) == ("a", 0.5)


def test_empty_training_or_prediction_input(spark, model):
    assert predict_languages(spark, model, []) == []
    (row,) = predict_languages(
        spark, fit_language_model(make_documents_df(spark, [])), ["some words"]
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            make_documents_df(spark, [(1, "a", lang) for lang in "xyz"]),
            max_languages=2,
        )
