"""Shuffle-free byte-level BPE encoding and decoding of a corpus using the tokenization automaton.

Token ids are stored in a binary column of little-endian uint32 values, the format that training code memory-maps.
The lookup tables are compiled once and broadcast; their size depends only on the tokenizer file.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm.arrays import from_binary, to_binary
from cardloom.llm.automaton import NO_TOKEN, Automaton
from cardloom.llm.presplit import BYTE_OF, PreTokenizer
from cardloom.llm.texts import Words, slice_batches, split_by_bytes, sanitized_text

ID_TYPE = np.dtype("<u4")
# The automaton needs about 100 bytes per symbol, so the distinct words of a batch are encoded in chunks.
_PART_BYTES = 2**21


class BpeCodec(NamedTuple):
    """A compiled tokenizer. `labels` holds the bytes emitted by each arc; decoding joins them with `separator`."""

    automaton: Automaton
    steps: dict
    added: list[str]
    labels: pa.LargeBinaryArray
    separator: bytes

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        pre_tokenizer = PreTokenizer(self.steps, self.added)
        if pre_tokenizer.by_characters:
            # Whitespace is dropped and no token spans it, so each distinct word only needs to be encoded once.
            words = Words.of(texts)
            chunks = (
                words.vocabulary[span]
                for span in split_by_bytes(words.vocabulary, _PART_BYTES)
            )
            ids = pa.concat_arrays(
                [self._encode_words(chunk, pre_tokenizer) for chunk in chunks]
            ).take(words.codes)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]
        ids = self._run(*pre_tokenizer.split(texts))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each sequence of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown = np.flatnonzero(ids >= len(self.labels))
        labels = self.labels.take(np.delete(ids, unknown))
        sequences = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(unknown, offsets), labels
        )
        joined = pc.binary_join(sequences, pa.scalar(self.separator, labels.type))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(
        self, words: pa.StringArray, pre_tokenizer: PreTokenizer
    ) -> pa.LargeListArray:
        is_plain = pre_tokenizer.is_plain(words)
        splits = pre_tokenizer.split(
            words.filter(~is_plain)
        ), pre_tokenizer.split_plain(words.filter(is_plain))
        indices = (
            np.where(
                is_plain, np.sum(~is_plain) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([self._run(*split) for split in splits]).take(indices)

    def _run(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
        end_tokens = self.automaton.encode(symbols)
        ends = np.flatnonzero(end_tokens != NO_TOKEN)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(ends, offsets), end_tokens[ends].astype(ID_TYPE)
        )


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path of `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def compile_codec(path: str) -> BpeCodec:
    """Compile a byte-level BPE file from the `tokenizers` library. Raises ValueError for unsupported features."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    decoder = (config["decoder"] or {}).get("type")
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"]) and decoder in (
        None,
        "ByteLevel",
    )
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = model["vocab"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    characters = sorted(BYTE_OF, key=BYTE_OF.get)
    alphabet = [
        vocab[char + suffix]
        for suffix in ("", model["end_of_word_suffix"] or "")
        for char in characters
    ]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]

    labels = [b""] * (1 + max((vocab | added_tokens).values()))
    for text, token in (vocab | added_tokens).items():
        labels[token] = (
            bytes(map(BYTE_OF.get, text))
            if decoder and text not in added_tokens
            else text.encode()
        )
    return BpeCodec(
        Automaton.compile([*alphabet, *added_tokens.values()], merges),
        {name: config[name] for name in ("normalizer", "pre_tokenizer")},
        list(added_tokens),
        pa.array(labels, pa.large_binary()),
        b"" if decoder else b" ",
    )


def broadcast_codec(spark: SparkSession, path: str) -> Callable[[], BpeCodec]:
    """Broadcast the compiled tokenizer and return a function that retrieves it on executors."""
    automaton, *other_fields = compile_codec(path)
    codec_broadcast = spark.sparkContext.broadcast((tuple(automaton), other_fields))
    return lambda: BpeCodec(
        Automaton(*codec_broadcast.value[0]), *codec_broadcast.value[1]
    )


def encode_documents(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full `text`, returning `doc_id`, `n_tokens` and `ids`, plus `decoded` if `round_trip` is set.

    The ids match the `tokenizers` library without truncation, padding or surrounding special tokens. Added tokens
    that appear in the text map to their ids. Null text is treated as empty and has no ids. Each input row produces
    one output row, even with a null or duplicate `doc_id`. Other columns are ignored.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in slice_batches(batches):
            ids, offsets = codec.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(ids, offsets),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": codec.decode(ids, offsets)} if round_trip else {})
            )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        encode_batches, schema
    )


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, keeping added tokens. An existing `decoded` is replaced.

    Null ids decode to an empty string. If the tokenizer has no decoder, tokens are joined with spaces.
    """
    get_codec = broadcast_codec(df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(*from_binary(ids, ID_TYPE))

    return df.withColumn("decoded", decode("ids"))
