"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from unittest.mock import patch

import numpy as np
import pytest

from cardloom.llm import signature_tree
from cardloom.llm.jaccard import drop_near_duplicates, near_duplicate_classes
from cardloom.llm.queries import near_duplicates
from tests.llm.corpus import (
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table_rows, values


def brute_force_clusters(sets: list[set], threshold: float) -> list[int]:
    labels = list(range(len(sets)))
    for left, right in combinations(range(len(sets)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(
    texts: list[str], width: int = 5, threshold: float = 0.75
) -> list[tuple[int, int, int]]:
    shingle_sets = []
    for text in texts:
        words = split_words(
            text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        shingle_sets.append(
            {
                " ".join(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            brute_force_clusters(shingle_sets, threshold),
        )
    )


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by repeatedly copying and lightly editing earlier ones, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    texts = [
        generate_prose(seed + length, length).split() for length in (3, 9, 30, 60, 200)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(2 + len(words) // 30)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = generate_prose(
                rng.randrange(10**6), rng.randrange(3)
            ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("seed", range(6))
def test_tree_matches_brute_force_despite_bitmap_collisions(seed, monkeypatch):
    monkeypatch.setattr(signature_tree, "_BITS_PER_TOKEN", seed % 3)
    word_sets = [
        set(text.split()) for text in generate_near_duplicates(seed, 200) if text
    ]
    word_ids = {
        word: word_id for word_id, word in enumerate(sorted(set().union(*word_sets)))
    }
    arrays = [np.array(sorted(map(word_ids.get, word_set))) for word_set in word_sets]
    labels = signature_tree.merge_similar(
        arrays, np.arange(len(word_sets)), Fraction(7, 8)
    ).tolist()
    assert [labels.index(label) for label in labels] == brute_force_clusters(
        word_sets, 0.875
    )


def test_tree_verifies_few_pairs_among_similar_and_dissimilar_sets():
    similar_sets = [np.append(np.arange(50), 1000 + n) for n in range(500)]
    dissimilar_sets = [
        np.append(np.arange(25), 10_000 + 26 * n + np.arange(26)) for n in range(500)
    ]
    with patch.object(
        signature_tree, "_similar", wraps=signature_tree._similar
    ) as similarity_spy:
        labels = signature_tree.merge_similar(
            similar_sets + dissimilar_sets, np.arange(1000), Fraction(3, 4)
        )
    assert len(set(labels)) == 501 and similarity_spy.call_count < 1000


@pytest.mark.parametrize(
    ("width", "threshold", "block_weight"),
    [(5, 0.75, 2**19), (5, 0.75, 4000), (2, 0.875, 9000), (1, 1.0, 2**19)],
)
def test_clusters_match_brute_force_in_small_and_split_groups(
    spark, monkeypatch, width, threshold, block_weight
):
    monkeypatch.setattr("cardloom.llm.texts.SLICE_BYTES", 9000)
    texts = generate_near_duplicates(width, 400)
    result_df = near_duplicate_classes(
        documents(spark, enumerate(texts)).repartition(3),
        width,
        threshold,
        block_weight,
    )
    assert values(result_df) == brute_force_near_duplicates(texts, width, threshold)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h",
        "A B C D E F G",
        "p q r s t u v",
        "p q r s t u",
        "É b",
        "é b",
    ]
    result_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert values(result_df) == [
        (0, 4, 0),
        (1, 3, 0),
        (2, 3, 2),
        (3, 2, 3),
        (4, 1, 4),
        (5, 1, 5),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 700_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, long_text),
        (6, long_text + " more"),
        (None, "few words"),
    ]
    rows += [(7, "Few\twords"), (8, "other"), (8, "text"), (None, "alone")] + [
        (9, "hot row")
    ] * 300
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (None, 7),
        (7, 7),
        (8, 8),
        (8, 8),
        (None, None),
    ]
    assert Counter(
        values(near_duplicate_classes(docs), "doc_id", "component_id")
    ) == Counter(expected + [(9, 9)] * 300)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 2, 3, 4, 5, 7, 8, 8, 9]


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_table_without_shingles(spark, rows):
    assert values(near_duplicate_classes(documents(spark, rows))) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


def test_corpus_clusters_match_brute_force(spark, data_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert values(near_duplicates(spark, data_dir)) == brute_force_near_duplicates(
        texts
    )
