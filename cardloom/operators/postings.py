"""Build the posting lists of a trigram inverted index."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_SIZE = 3
POSTINGS_SCHEMA = "gram string, doc_ids array<bigint>"

# Three code points pack into one 64-bit integer.
_BITS_PER_CODE_POINT = 21
_SHIFTS = np.arange(NGRAM_SIZE) * _BITS_PER_CODE_POINT

_BYTES_AT_ONCE = 4 * 2**20


def build_posting_lists(
    documents: DataFrame, text_columns: Sequence[Column]
) -> DataFrame:
    """Return partial posting lists (`gram`, `doc_ids`) for `text_columns`. Each gram-document pair appears once.

    Lists are built per chunk of a few megabytes, so there is no shuffle and rows stay small even for the most
    frequent n-gram. Exploding to one Spark row per n-gram is several times slower.
    """
    non_null_texts = (
        F.coalesce(text, F.lit("")).alias(f"text_{n}")
        for n, text in enumerate(text_columns)
    )
    return documents.select("doc_id", *non_null_texts).mapInArrow(
        _invert_batches, POSTINGS_SCHEMA
    )


def _invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_chunk = 1 + batch.num_rows * _BYTES_AT_ONCE // max(batch.nbytes, 1)
        for start in range(0, batch.num_rows, rows_per_chunk):
            yield _invert(batch.slice(start, rows_per_chunk))


def _invert(documents: pa.RecordBatch) -> pa.RecordBatch:
    doc_ids, *columns = documents.columns
    n_docs = len(doc_ids)
    codes, text_indices = _encode_ngrams(
        [text for column in columns for text in column.to_pylist()]
    )
    ngrams = pa.array(codes).dictionary_encode()

    # Encode each (n-gram, document) pair as one integer, so sorting groups by n-gram and makes duplicates adjacent.
    pairs = np.sort(
        ngrams.indices.to_numpy().astype(np.int64) * n_docs + text_indices % n_docs
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs, np.arange(len(ngrams.dictionary) + 1) * n_docs)
    posting_lists = pa.ListArray.from_arrays(offsets, doc_ids.take(pairs % n_docs))
    return pa.record_batch(
        {"gram": _decode_ngrams(ngrams.dictionary.to_numpy()), "doc_ids": posting_lists}
    )


def _encode_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return every n-gram packed as an integer, along with the index of its source text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    starts = np.flatnonzero(
        text_indices[: 1 - NGRAM_SIZE] == text_indices[NGRAM_SIZE - 1 :]
    )
    return (
        sum(
            code_points[offset:][starts] << shift
            for offset, shift in enumerate(_SHIFTS)
        ),
        text_indices[starts],
    )


def _decode_ngrams(codes: np.ndarray) -> pa.Array:
    code_points = (codes[:, None] >> _SHIFTS) % 2**_BITS_PER_CODE_POINT
    chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    return pa.array(
        [
            chars[start : start + NGRAM_SIZE]
            for start in range(0, len(chars), NGRAM_SIZE)
        ],
        pa.string(),
    )
