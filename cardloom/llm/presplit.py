"""Text normalization and pre-tokenization into words, encoded as input symbols for the BPE automaton.

Words are defined by the tokenizer file's normalizer and pre-tokenizer. Each call to them takes microseconds, so
where characters can be processed independently of their context, a fast path calls them once per character instead.
"""

import json
import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardloom.llm.arrays import lengths_to_offsets, segment_sum
from cardloom.llm.automaton import WORD_END
from cardloom.llm.texts import code_points, map_code_points

# Byte-level vocabularies map printable bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# Start of each symbol range: non-final bytes, word-final bytes and added tokens.
INNER_BYTES = 1
LAST_BYTES = 257
ADDED_TOKENS = 513

# Serialized config of the common tokenizers that lowercase text and drop whitespace.
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_LETTER_RUN_STEPS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


class PreTokenizer:
    """Normalizes texts and splits them into words of BPE input symbols.

    `config` holds a tokenizer file's normalizer and pre_tokenizer. `added_tokens` must be in symbol order.
    """

    def __init__(self, config: dict, added_tokens: Sequence[str]):
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps({**config, "model": empty_model}))
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token: symbol for symbol, token in enumerate(added_tokens, ADDED_TOKENS)
        }
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len)[::-1])) or '(?!)'})"
        )
        self.by_characters = config == {
            "normalizer": {"type": "Sequence", "normalizers": _LOWER_CASE_STEPS},
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": _LETTER_RUN_STEPS},
        }

    def split(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Pre-tokenize arbitrary texts, returning a flat symbol array and per-text offsets."""
        translation_table = {
            ord(character): INNER_BYTES + byte for character, byte in BYTE_OF.items()
        }

        def encode_segment(segment: str) -> str:
            if segment in self._added:
                return chr(self._added[segment]) + chr(WORD_END)
            return "".join(
                word.translate(translation_table) + chr(WORD_END)
                for word, _ in self._cut(self._normalize(segment))
            )

        encoded = [
            "".join(map(encode_segment, self._around_added.split(text)))
            for text in texts.to_pylist()
        ]
        symbols, offsets = code_points(pa.array(encoded, pa.large_string()))
        return _mark_last_bytes(symbols.astype(np.int32)), offsets

    def is_plain(self, texts: pa.StringArray) -> np.ndarray:
        """Return a mask of the texts eligible for `split_plain`, assuming `by_characters` is true."""
        codepoints, offsets = code_points(texts)
        return (
            segment_sum(map_code_points(codepoints, self._needs_context), offsets) == 0
        )

    def split_plain(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized `split`, where a word is one numeric character, a run of letters, or a run of other characters."""
        codepoints, offsets = code_points(texts)
        codepoints = map_code_points(
            codepoints, lambda character: ord(self._normalize(character))
        )
        char_classes = map_code_points(codepoints, self._kind)
        is_word_end = (char_classes == _NUMBER) | (
            char_classes != np.roll(char_classes, -1)
        )
        is_word_end[offsets[offsets > 0] - 1] = True
        in_word = char_classes != _SPACE
        codepoints = codepoints[in_word]
        is_word_end = is_word_end[in_word]
        offsets = lengths_to_offsets(in_word)[offsets]

        symbol_offsets = lengths_to_offsets(
            1
            + (codepoints > 0x7F)
            + (codepoints > 0x7FF)
            + (codepoints > 0xFFFF)
            + is_word_end
        )
        symbols = np.full(symbol_offsets[-1], INNER_BYTES, np.int32)
        symbols[symbol_offsets[1:][is_word_end] - 1] = WORD_END
        utf8 = codepoints.astype("<u4").tobytes().decode("utf-32-le").encode()
        symbols[symbols != WORD_END] += np.frombuffer(utf8, np.uint8)
        return _mark_last_bytes(symbols), symbol_offsets[offsets]

    def _needs_context(self, character: str) -> bool:
        """Return whether the character is ineligible for the per-character fast path.

        Combining marks and Hangul jamo compose with adjacent characters, an apostrophe may start a contraction
        suffix, and other characters may start an added token.
        """
        return (
            unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
            or "ᄀ" <= character <= "ᇿ"
            or character == "'"
            or any(token.startswith(character) for token in self._added)
            or len(self._normalize(character)) != 1
        )

    def _kind(self, character: str) -> int:
        if not self._cut(character):
            return _SPACE
        if len(self._cut("a" + character)) == 1:
            return _LETTER
        return _OTHER if len(self._cut("!" + character)) == 1 else _NUMBER


def _mark_last_bytes(symbols: np.ndarray) -> np.ndarray:
    last_indices = np.flatnonzero(symbols == WORD_END) - 1
    symbols[last_indices[symbols[last_indices] < LAST_BYTES]] += (
        LAST_BYTES - INNER_BYTES
    )
    return symbols
