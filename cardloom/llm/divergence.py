"""Quality filtering based on how far a document diverges from a language's reference distributions.

Each language reference consists of two histograms: character classes and most frequent words. A document is compared
with the references by Jensen-Shannon distance (base 2, so from 0 to 1) and evaluated against the nearest one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import build_histograms
from cardloom.llm.text_counts import (
    CHARACTER_CLASSES,
    base_counts,
    character_histograms,
)
from cardloom.llm.texts import (
    Words,
    slice_by_language,
    sanitized_text,
    with_text_metrics,
)
from cardloom.operators.ranking import top_per_group

MAX_REFERENCE_BINS = 1_000_000
_EDGE_PUNCTUATION = ".,;:!?\"'()[]¡¿«»“”„‘’"
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reason string, reference_lang string, character_distance double, word_distance double"
)


class LanguageReference(NamedTuple):
    """Reference distributions for a language. The last entry of `word_shares` covers words not in `common_words`."""

    language: str
    character_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least `min_words`, with at most `max_repeat_percent` of them in repeated runs. The
    distance checks apply only to texts with at least `guard_characters` or `guard_words`, respectively. Short texts
    still have sampling noise, so each distance threshold is widened by `noise_allowance` times the expected divergence
    of a true sample of that length. Texts with more than `max_reference_symbols_percent` symbols per 100 words are
    excluded when fitting references.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    guard_characters: int = 150
    guard_words: int = 50
    character_distance: float = 0.18
    word_distance: float = 0.22
    noise_allowance: float = 2.0
    max_reference_symbols_percent: int = 10

    def base_failed(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        n_words = counts["n_words"]
        return (n_words < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
        )


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    thresholds: QualityThresholds = QualityThresholds(),
) -> list[LanguageReference]:
    """Fit one reference per `lang` from exact counts over the full text of all prose-like documents.

    Only texts that pass the base rules and have few symbols are used, so bulk junk can't skew the reference. Rows
    with a null language are skipped, and duplicate rows count each time. Ties in word frequency are broken
    alphabetically. Counts are pre-aggregated within each task, so a dominant language doesn't become a hot key.
    Raises ValueError if there are so many languages that the references exceed `MAX_REFERENCE_BINS`.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_bins(batches, thresholds),
        "lang string, kind string, item string, n long",
    )
    counts = partial_counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    top_n = max(common_words, len(CHARACTER_CLASSES))
    rows = top_per_group(
        counts, ["lang", "kind"], [F.desc("n"), "item"], top_n, "rank"
    ).take(MAX_REFERENCE_BINS + 1)
    if len(rows) > MAX_REFERENCE_BINS:
        raise ValueError("the column lang has too many values to be a language")

    bins_by_language: dict[str, dict[str, dict[str, int]]] = {}
    for row in sorted(rows, key=lambda row: (row.lang, row.rank)):
        bins_by_language.setdefault(row.lang, {}).setdefault(row.kind, {})[
            row.item
        ] = row.n
    references = []
    for language, bins in bins_by_language.items():
        top_words = dict(list(bins["word"].items())[:common_words])
        word_counts = np.array(
            [*top_words.values(), bins["total"]["words"] - sum(top_words.values())]
        )
        char_counts = np.array([bins["character"][name] for name in CHARACTER_CLASSES])
        references.append(
            LanguageReference(
                language,
                char_counts / char_counts.sum(),
                list(top_words),
                word_counts / word_counts.sum(),
            )
        )
    return references


def evaluate_documents(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality columns computed from each full `text`, without a shuffle. Columns of the same names are replaced.

    Adds the counts from `base_counts`, `base_failed`, `kept`, the rejection `reason` ('base', 'characters' or
    'words'), the nearest `reference_lang` (the first one on ties) and the two distances to it.
    Null or blank text has zero counts, fails the base rules and has null distances. If there are no references,
    only the base rules apply. Duplicate rows get the same result, and empty input produces empty output.
    """
    return with_text_metrics(
        docs,
        lambda texts: _evaluate_texts(texts, references, thresholds),
        _VERDICT_SCHEMA,
    )


def jensen_shannon(counts: np.ndarray, reference_probs: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance from each row of `counts` to the distribution `reference_probs`."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((probs + reference_probs) / 2)
        - (_entropy(probs) + _entropy(reference_probs)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _normalize_vocabulary(words: Words) -> pa.StringArray:
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), _EDGE_PUNCTUATION)


def _count_bins(
    batches: Iterator[pa.RecordBatch], thresholds: QualityThresholds
) -> Iterator[pa.RecordBatch]:
    for language, texts in slice_by_language(batches):
        words = Words.of(texts)
        metrics = base_counts(texts, words)
        has_few_symbols = (
            100 * metrics["n_symbols"]
            <= thresholds.max_reference_symbols_percent * words.counts
        )
        is_prose = has_few_symbols & ~thresholds.base_failed(metrics)
        codes = words.codes[np.repeat(is_prose, words.counts)]
        if not len(codes):
            continue
        word_counts = pa.table(
            {
                "item": _normalize_vocabulary(words),
                "n": np.bincount(codes, minlength=len(words.vocabulary)),
            }
        )
        totals = (
            word_counts.filter(pc.field("n") > 0)
            .group_by("item", use_threads=False)
            .aggregate([("n", "sum")])
        )
        for kind, items, counts in (
            ("word", totals["item"].cast(pa.string()), totals["n_sum"]),
            (
                "character",
                list(CHARACTER_CLASSES),
                character_histograms(texts, words)[is_prose].sum(axis=0),
            ),
            ("total", ["words"], [len(codes)]),
        ):
            key_columns = {
                "lang": pa.repeat(language, len(items)),
                "kind": pa.repeat(kind, len(items)),
            }
            yield from pa.table(
                {**key_columns, "item": items, "n": counts}
            ).to_batches()


def _compute_distances(
    texts: pa.StringArray, words: Words, references: Sequence[LanguageReference]
) -> Iterator[np.ndarray]:
    """For each reference, yield the texts' character distances (first row) and word distances (second row)."""
    char_counts = character_histograms(texts, words)
    vocab = _normalize_vocabulary(words)
    reference_words = pa.array(
        [word for reference in references for word in reference.common_words],
        vocab.type,
    )
    is_common = pc.is_in(vocab, reference_words).to_numpy(zero_copy_only=False)[
        words.codes
    ]
    text_indices = words.owners[is_common]
    codes = words.codes[is_common]
    for reference in references:
        other_bin = len(reference.common_words)
        bins = (
            pc.index_in(vocab, pa.array(reference.common_words, vocab.type))
            .fill_null(other_bin)
            .to_numpy()
        )
        counts = build_histograms(text_indices, bins[codes], len(texts), other_bin + 1)
        counts[:, other_bin] = words.counts - counts[:, :other_bin].sum(axis=1)
        yield np.stack(
            [
                jensen_shannon(char_counts, reference.character_shares),
                jensen_shannon(counts, reference.word_shares),
            ]
        )


def _evaluate_texts(
    texts: pa.StringArray,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
) -> dict:
    words = Words.of(texts)
    counts = base_counts(texts, words)
    n_words = counts["n_words"]
    n_characters = pc.utf8_length(texts).to_numpy()
    base_failed = thresholds.base_failed(counts)

    nearest_lang = np.full(len(texts), None, object)
    n_word_bins = np.ones(len(texts))
    best_distances = np.full((2, len(texts)), np.inf)
    for reference, distances in zip(
        references, _compute_distances(texts, words, references)
    ):
        is_closer = (distances.sum(axis=0) < best_distances.sum(axis=0)) & (n_words > 0)
        nearest_lang[is_closer], n_word_bins[is_closer] = reference.language, len(
            reference.word_shares
        )
        best_distances[:, is_closer] = distances[:, is_closer]
    char_distance, word_distance = best_distances
    has_reference = np.isfinite(word_distance)

    def exceeds_threshold(
        distance: np.ndarray, threshold: float, n_bins: np.ndarray | int
    ) -> np.ndarray:
        # A sample of n items over b bins diverges from its source by about (b - 1) / (8 n ln 2) bits.
        # Characters are sampled a word at a time, so n is the word count for both histograms.
        noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
        return has_reference & (
            distance**2 > threshold**2 + thresholds.noise_allowance * noise
        )

    chars_failed = exceeds_threshold(
        char_distance, thresholds.character_distance, len(CHARACTER_CLASSES)
    )
    chars_failed &= n_characters >= thresholds.guard_characters
    words_failed = exceeds_threshold(
        word_distance, thresholds.word_distance, n_word_bins
    ) & (n_words >= thresholds.guard_words)
    passed = ~(base_failed | chars_failed | words_failed)
    return {
        **counts,
        "base_failed": base_failed,
        "kept": passed,
        "reason": np.select(
            [passed, base_failed, chars_failed], [None, "base", "characters"], "words"
        ),
        "reference_lang": nearest_lang,
        "character_distance": np.ma.array(char_distance, mask=~has_reference),
        "word_distance": np.ma.array(word_distance, mask=~has_reference),
    }
