"""Test base metrics against a reference implementation, and filter verdicts against labels and synthetic junk text."""

import math
from collections import Counter

import numpy as np
import pytest

from cardloom.llm.divergence import fit_references, jensen_shannon, evaluate_documents
from cardloom.llm.queries import divergence_verdicts
from tests.llm.corpus import (
    documents,
    make_labelled_documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table_rows, values

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [(n, generate_prose(n, 300), "xx") for n in range(20)] + [
        (20, None, "yy"),
        (21, "word", None),
        (None, " ", "xx"),
    ]
    return fit_references(
        with_conflicting_columns(make_labelled_documents(spark, rows)), common_words=8
    )


def test_jensen_shannon_distance_is_sqrt_of_base2_divergence():
    distances = jensen_shannon(
        np.array([[3, 3, 0], [0, 0, 5], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_reference_has_exact_frequencies_from_nonblank_rows_with_language(references):
    counts = Counter(word for n in range(20) for word in generate_prose(n, 300).split())
    common_words = sorted(counts, key=lambda word: (-counts[word], word))[:8]
    (reference,) = references
    assert (reference.language, reference.common_words) == ("xx", common_words)
    assert reference.word_shares[:-1] == pytest.approx(
        [counts[word] / 6000 for word in common_words]
    )


def test_high_junk_volume_does_not_skew_reference(spark, references):
    junk_rows = [
        (n, generate_prose(n, 3000).replace(" ", "### "), "xx") for n in range(20)
    ] + [(99, "spam " * 9000, "xx")] * 50
    (reference,) = fit_references(
        make_labelled_documents(
            spark, [(n, generate_prose(n, 300), "xx") for n in range(20)] + junk_rows
        ),
        8,
    )
    assert reference.common_words == references[0].common_words
    assert reference.character_shares == pytest.approx(references[0].character_shares)


def test_base_metrics_on_edge_case_rows(spark, references):
    texts = [
        None,
        "",
        " \n\t\x0b",
        "a\n\na\n \n \na \na",
        "é🔥\u00a0x\x1c #<a>",
        "a a a a a a",
    ]
    texts += [
        "1 2 3 4 5 x 1 2 3 4 5",
        generate_prose(1, 900_000),
        "x" * 5_000_000,
        generate_prose(2, 30),
        generate_prose(2, 30),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    result_df = evaluate_documents(
        with_conflicting_columns(documents(spark, rows)), references
    )
    assert Counter(values(result_df, "doc_id", *BASE_COLUMNS)) == Counter(
        (doc_id, *reference_base_metrics(text)) for doc_id, text in rows
    )
    assert (
        values(result_df.filter("doc_id < 3"), "kept", "reason", "word_distance")
        == [(False, "base", None)] * 3
    )
    assert set(values(result_df, "row")) == {"extra"}


def test_divergent_text_is_rejected_only_when_long_enough(spark, references):
    foreign_syllables = ("zu", "qe", "wy", "xo", "ve")
    texts = [
        generate_prose(50, 200),
        generate_prose(51, 200).upper(),
        generate_prose(52, 400, foreign_syllables),
    ]
    texts += [generate_prose(53, 12).upper(), generate_prose(54, 40, foreign_syllables)]
    result_df = evaluate_documents(documents(spark, enumerate(texts)), references)
    assert [reason for _, reason in values(result_df, "doc_id", "reason")] == [
        None,
        "characters",
        "words",
        None,
        None,
    ]


def test_falls_back_to_base_rules_without_references(spark):
    empty_df = make_labelled_documents(spark, [])
    assert fit_references(empty_df) == []
    assert evaluate_documents(empty_df, []).isEmpty()
    result_df = evaluate_documents(
        documents(spark, [(1, generate_prose(1, 99).upper()), (2, "short")]), []
    )
    assert values(result_df, "doc_id", "kept", "reference_lang") == [
        (1, True, None),
        (2, False, None),
    ]


def test_corpus_verdicts_agree_with_labels(spark, data_dir):
    results_by_id = {
        row.doc_id: row for row in divergence_verdicts(spark, data_dir).collect()
    }
    for row in read_table_rows(data_dir, "documents"):
        assert tuple(
            results_by_id[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == reference_base_metrics(row["text"])
    labelled_results = [
        (row["quality"], results_by_id[row["doc_id"]])
        for row in read_table_rows(data_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_results
                if quality and not row.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_results
                if not quality and not row.base_failed
            ]
        )
        < 0.15
    )
