"""Test the BPE automaton against a reference implementation, and the codec against the tokenizers library."""

import hashlib
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardloom.llm.automaton import NO_TOKEN, WORD_END, Automaton
from cardloom.llm.bpe import (
    compile_codec,
    decode_ids,
    encode_documents,
    get_tokenizer_path,
)
from cardloom.llm.queries import token_digests
from cardloom.operators.joins import create_small_df
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.support import read_table_rows, values

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def reference_bpe_merge(
    word: tuple[int, ...], merges: list[tuple[int, int, int]]
) -> list[int]:
    tokens = "".join(map(chr, word))
    for left, right, merged in merges:
        tokens = tokens.replace(chr(left) + chr(right), chr(merged))
    return list(map(ord, tokens))


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    codec = compile_codec(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ids, offsets = codec.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, actual, expected)
        if actual_ids != expected_ids
    ] == []
    assert codec.decode(ids, offsets).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_on_random_merges(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(1, min(new_id, 12)), rng.randrange(1, min(new_id, 12)), new_id)
        for new_id in range(4, 40)
    ]
    automaton = Automaton.compile([1, 2, 3], merges)
    words = [
        *product((1, 2, 3), repeat=6),
        (1,) * 101,
        tuple(rng.choices((1, 2, 3), k=500)),
    ]
    token_ids = automaton.encode(
        np.array([symbol for word in words for symbol in (*word, WORD_END)])
    )
    assert token_ids[token_ids != NO_TOKEN].tolist() == [
        token for word in words for token in reference_bpe_merge(word, merges)
    ]


@pytest.mark.parametrize("merges", [[(1, 4, 3), (1, 1, 4)], [(1, 2, 3), (2, 1, 3)]])
def test_rejects_invalid_merge_rules(merges):
    with pytest.raises(ValueError):
        Automaton.compile([1, 2], merges)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_codec_matches_reference_on_random_edge_case_texts(name):
    parts = [
        *"aAbes'tİıΣςßǅ9٣½!.<|> \t\n\x00\x1c\x85\xa0\u2003\u0301\u0338\u212b\u1100\u1161한漢🔥"
    ]
    parts += ["'ll", "the", "</w>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(0)
    assert_matches_reference_tokenizer(
        name, ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    )


def test_codec_matches_reference_on_first_two_unicode_planes():
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert_matches_reference_tokenizer(
        TOKENIZER_FILES[0],
        [f"a{char}{next_char} !{char}1" for char, next_char in pairwise(characters)],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "texts", [[""], [" "], ["'"], ["ab" * 100_000, generate_prose(1, 50_000)]]
)
def test_codec_handles_near_empty_batches_and_very_long_words(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_edge_case_rows_round_trip(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(1, None), (2, ""), (None, " Two\n\nlines 🔥 "), (3, "same"), (3, "same")]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), path
    )
    assert Counter(
        values(decode_ids(encoded_df, path), "doc_id", "decoded")
    ) == Counter((doc_id, text or "") for doc_id, text in rows)
    assert encode_documents(documents(spark, []), path).isEmpty()


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    ids = [64, 999_999, 172]
    df = create_small_df(
        spark, [(None,), (np.array(ids, "<u4").tobytes(),)], "ids binary"
    )
    assert values(decode_ids(df, path), "decoded") == [
        "",
        Tokenizer.from_file(path).decode(ids),
    ]


def test_corpus_token_digests_match_reference(spark, data_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        outputs = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(output).hexdigest() for output in outputs),
            )
        )
    assert values(token_digests(spark, data_dir)) == sorted(expected)
