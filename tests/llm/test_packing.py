"""Test sequence packing: each token is in exactly one chunk, sequences are contiguous, and placement is best-fit."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardloom.llm.bpe import get_tokenizer_path
from cardloom.llm.packing import (
    BestFitBins,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from cardloom.llm.queries import packed_pieces
from cardloom.operators.joins import create_small_df
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.support import read_table_rows, values


def expected_pieces(rows: list[tuple], window: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        chunks += [
            (doc_id, pos, len(ids), ids[pos : pos + window].tobytes())
            for pos in range(0, len(ids), window)
        ]
    return chunks


def compute_fill_ratio(packed_df, window: int) -> float:
    """Return the fraction of capacity used, asserting that each sequence is contiguous and fits the window."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= window
        end_offsets[sequence_id] += length
    return sum(end_offsets.values()) / (window * len(end_offsets))


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_selects_tightest_bin(window):
    bins = BestFitBins(window)
    free_space = {}
    rng = random.Random(window)
    for length in (rng.randint(1, window) for _ in range(500)):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length), default=window
        )
        bin_id, offset = bins.place(length)
        assert free_space.get(bin_id, window) == best_fit_space == window - offset
        free_space[bin_id] = best_fit_space - length


def test_packs_longest_chunks_first_and_breaks_ties_by_id(spark):
    rows = [(n, 0, length) for n, length in enumerate((3, 6, 4, 8, 6, 2))]
    packed_df = pack_chunks(
        create_small_df(spark, rows, "doc_id long, start long, length long"), window=10
    )
    expected = [(0, 0, 3), (0, 8, 5), (1, 0, 1), (1, 6, 0), (2, 0, 4), (2, 6, 2)]
    assert values(packed_df, "sequence_id", "offset", "doc_id") == expected


def test_assembles_sequences_from_edge_case_rows_across_groups(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (3, generate_prose(3, 30_000))] + [
        (4, "a hot row")
    ] * 300
    rows += [(n, generate_prose(n, n % 20)) for n in range(10, 700)]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(),
        2,
        window=64,
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df), window=64, group_pieces=1000
    )
    expected = expected_pieces(rows, 64)
    assert Counter(
        values(packed_df, "doc_id", "start", "doc_tokens", "ids")
    ) == Counter(expected)
    assert compute_fill_ratio(packed_df, 64) > 0.98

    actual = Counter()
    for sequence in assemble_sequences(packed_df, pad_id=9, window=64).collect():
        remaining_bytes = sequence.ids
        for chunk in sequence.pieces:
            actual[chunk.doc_id, chunk.start, remaining_bytes[: 4 * chunk.length]] += 1
            remaining_bytes = remaining_bytes[4 * chunk.length :]
        assert remaining_bytes == np.full(64 - sequence.n_tokens, 9, "<u4").tobytes()
    assert actual == Counter((doc_id, start, ids) for doc_id, start, _, ids in expected)


def test_handles_empty_table(spark):
    assert pack_chunks(
        chunk_documents(documents(spark, []), get_tokenizer_path(), 2)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack_chunks(
            create_small_df(
                spark, [(1, 0, length)], "doc_id long, start long, length long"
            ),
            window=10,
        )


def test_corpus_packing_preserves_chunks_and_fills_sequences(spark, data_dir):
    packed_df = packed_pieces(spark, data_dir)
    expected = expected_pieces(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        ],
        4096,
    )
    digests = sorted(
        (doc_id, start, total, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, total, ids in expected
    )
    assert (
        values(packed_df, "doc_id", "start", "doc_tokens", "length", "ids_crc32")
        == digests
    )
    assert compute_fill_ratio(packed_df, 4096) > 0.99
