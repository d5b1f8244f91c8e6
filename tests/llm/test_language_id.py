"""Test language identification against an unhashed naive Bayes reference and on held-out documents."""

import math
from collections import Counter

import numpy as np
import pytest

from cardloom.llm.language_id import (
    MAX_MODEL_CELLS,
    fit_language_model,
    identify_languages,
)
from cardloom.llm.queries import predicted_languages
from tests.llm.corpus import (
    documents,
    make_labelled_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import read_table_rows, values

CYRILLIC_SYLLABLES = ("да", "ко", "ми", "ру")


def test_posterior_matches_unhashed_naive_bayes(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = [f" {word} " for word in text.lower().split()]
        ngrams = (
            word[i : i + n]
            for word in padded
            for n in (1, 2)
            for i in range(len(word) - n + 1)
        )
        return [gram for gram in ngrams if gram.strip()]

    rows = [(1, "abba cab", "p"), (2, "Baba", "p"), (3, "cad dad", "q")]
    counts = {
        lang: Counter(
            gram
            for _, text, label in rows
            if label == lang
            for gram in extract_ngrams(text)
        )
        for lang in "pq"
    }
    vocab = set(counts["p"] | counts["q"])
    query_ngrams = [gram for gram in extract_ngrams("Cab ad z") if gram in vocab]
    joint_probs = {
        lang: prior
        * math.prod(
            (lang_counts[gram] + 1) / (lang_counts.total() + len(vocab))
            for gram in query_ngrams
        )
        for (lang, lang_counts), prior in zip(counts.items(), (2 / 3, 1 / 3))
    }
    model = fit_language_model(
        make_labelled_documents(spark, rows), longest_gram=2, smoothing=1
    )
    prediction = identify_languages(documents(spark, [(1, "Cab ad z")]), model).first()
    assert prediction.lang_pred == max(joint_probs, key=joint_probs.get)
    assert prediction.score == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
    )


def test_handles_edge_case_rows(spark):
    training_rows = [
        (1, generate_prose(1, 500), "la"),
        (1, generate_prose(1, 500), "la"),
        (None, generate_prose(2, 500, CYRILLIC_SYLLABLES), "cy"),
    ]
    invalid_rows = [(3, None, "no"), (4, "123", "no"), (5, "text", None)]
    model = fit_language_model(
        with_conflicting_columns(
            make_labelled_documents(spark, training_rows + invalid_rows)
        )
    )
    assert model.languages == ["cy", "la"]
    # The long text begins in one language, but most of it is in the other.
    texts = [
        None,
        "",
        "12 ?! ½ \u0301",
        generate_prose(3, 20_000)
        + " "
        + generate_prose(4, 400_000, CYRILLIC_SYLLABLES),
        "KIRA",
        "KIRA",
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    assert [row[1] for row in values(predictions_df, "doc_id", "lang_pred")] == [
        "und",
        "und",
        "und",
        "cy",
        "la",
        "la",
    ]
    assert values(predictions_df.filter("lang_pred = 'und'"), "score") == [0.0] * 3


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        make_labelled_documents(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    assert values(
        identify_languages(documents(spark, [(None, "same")]), model),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]
    assert values(
        identify_languages(documents(spark, [(1, "")]), model), "lang_pred"
    ) == ["und"]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_labelled_documents(spark, []))
    assert values(
        identify_languages(documents(spark, [(1, "word")]), model), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    docs = make_labelled_documents(spark, [(n, "a", str(n)) for n in range(33)])
    with pytest.raises(ValueError, match="too many"):
        fit_language_model(docs, buckets=MAX_MODEL_CELLS // 32)


def test_held_out_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = predicted_languages(spark, data_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
