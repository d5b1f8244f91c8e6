"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lowercased runs of letters, with a boundary marker at each end. No n-gram spans two words,
so a batch is scored as two sparse matrix products: distinct words by n-grams, then texts by distinct words.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, segment_sum
from cardloom.llm.texts import (
    Words,
    slice_by_language,
    code_points,
    map_code_points,
    sanitized_text,
    with_text_metrics,
)
from cardloom.storage.workspace import materialize_with_metrics, scratch_scope

UNDETERMINED = "und"
# Maximum number of float32 values in the broadcast matrix: 256 languages at the default bucket count.
MAX_MODEL_CELLS = 2**25
_DOC_COUNT_BUCKET = -1


class LanguageModel(NamedTuple):
    """Naive Bayes model parameters. `log_likelihoods` has a row per language and a column per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int


def fit_language_model(
    docs: DataFrame, longest_gram: int = 4, buckets: int = 2**17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model from per-`lang` counts of the n-grams of 1 to `longest_gram` characters in each full `text`.

    Rows with a null language or no letters are skipped, and duplicate rows count each time. Counts are pre-aggregated
    within each task, so a dominant language doesn't become a hot key.
    Raises ValueError if the model would exceed `MAX_MODEL_CELLS`.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, longest_gram, buckets),
        "lang string, bucket long, n long",
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    with scratch_scope():
        materialized, metrics = materialize_with_metrics(
            totals, languages=F.count_if(F.col("bucket") == _DOC_COUNT_BUCKET)
        )
        if metrics["languages"] * buckets > MAX_MODEL_CELLS:
            raise ValueError(
                f"{metrics['languages']} languages are too many for {buckets} buckets"
            )
        table = materialized.toArrow()

    languages = pc.unique(table["lang"]).sort()
    counts = np.zeros((len(languages), buckets + 1))
    counts[
        pc.index_in(table["lang"], languages).to_numpy(), table["bucket"].to_numpy()
    ] = table["n"].to_numpy()
    doc_counts = counts[:, _DOC_COUNT_BUCKET]
    ngram_counts = counts[:, :buckets]
    # N-grams unseen in all languages carry no signal. Smoothing them would favour the language with the least text.
    seen = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, seen] + smoothing
    log_likelihoods = np.zeros(ngram_counts.shape, np.float32)
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages.to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        longest_gram,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score`, using only the full `text` and without a shuffle.

    Existing columns with those names are replaced. A text that is null or has no letters gets 'und' and 0, as does
    every text if the model has no languages. Ties are broken alphabetically by language. Duplicate rows get the same
    prediction, and empty input produces empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return with_text_metrics(
        docs,
        lambda texts: _predict(texts, LanguageModel(*model_broadcast.value)),
        "lang_pred string, score double",
    )


def _normalize_character(character: str) -> int:
    return ord(character) if unicodedata.category(character)[0] in "LM" else ord(" ")


def _has_letter(words: Words) -> np.ndarray:
    codepoints, offsets = code_points(words.vocabulary)
    return (
        words.total(segment_sum(map_code_points(codepoints, str.isalpha), offsets)) > 0
    )


def _hash_ngrams(
    words: Words, longest_gram: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield a sparse matrix with a row per distinct word, as (bucket ids, row offsets)."""
    padding, separator = (pa.scalar(text, words.vocabulary.type) for text in (" ", ""))
    codepoints, offsets = code_points(
        pc.binary_join_element_wise(
            padding, pc.utf8_lower(words.vocabulary), padding, separator
        )
    )
    codepoints = map_code_points(codepoints, _normalize_character).astype(np.uint64)
    word_ids = offsets_to_segment_ids(offsets)
    is_letter = codepoints != ord(" ")
    hashes = np.zeros(len(codepoints), np.uint64)
    has_letter = np.zeros(len(codepoints), bool)
    for shift in range(min(longest_gram, len(codepoints))):
        count = len(codepoints) - shift
        hashes = (hashes[:count] + codepoints[shift:]) * np.uint64(0x9E3779B97F4A7C15)
        has_letter = has_letter[:count] | is_letter[shift:]
        is_valid = has_letter & (word_ids[:count] == word_ids[shift:])
        ngrams_per_word = np.bincount(
            word_ids[:count][is_valid], minlength=len(words.vocabulary)
        )
        yield (hashes[is_valid] >> np.uint64(32)).astype(
            np.int64
        ) % buckets, lengths_to_offsets(ngrams_per_word)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest_gram: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for language, texts in slice_by_language(batches):
        words = Words.of(texts)
        if n_docs := _has_letter(words).sum():
            counts = np.zeros(buckets)
            frequencies = words.frequencies
            for bucket_ids, offsets in _hash_ngrams(words, longest_gram, buckets):
                counts += np.bincount(
                    bucket_ids, np.repeat(frequencies, np.diff(offsets)), buckets
                )
            nonzero = np.flatnonzero(counts)
            columns = {
                "bucket": np.append(nonzero, _DOC_COUNT_BUCKET),
                "n": np.append(counts[nonzero], n_docs).astype(int),
            }
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(nonzero) + 1), **columns}
            )


def _predict(texts: pa.StringArray, model: LanguageModel) -> dict:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = Words.of(texts)
    ngrams = list(
        _hash_ngrams(words, model.longest_gram, model.log_likelihoods.shape[1])
    )
    log_joint = np.tile(model.log_priors, (len(texts), 1))
    for lang_index, weights in enumerate(model.log_likelihoods):
        word_scores = np.zeros(len(words.vocabulary))
        for bucket_ids, offsets in ngrams:
            word_scores += segment_sum(weights[bucket_ids], offsets)
        log_joint[:, lang_index] += words.total(word_scores)
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = _has_letter(words)
    predictions = np.array(model.languages, object)[log_joint.argmax(axis=1)]
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": np.where(has_letter, posterior, 0.0),
    }
