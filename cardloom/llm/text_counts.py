"""Document-level text statistics shared by the quality rules and the quality classifier."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import (
    find_run_offsets,
    build_histograms,
    offsets_to_segment_ids,
    segment_sum,
)
from cardloom.llm.texts import Words, code_points, map_code_points

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
CHARACTER_CLASSES = (
    "space",
    "lower",
    "upper",
    "caseless",
    "digit",
    "punctuation",
    "exclamation",
    "symbol",
    "other",
)
# Maps a Unicode general category, or its first letter, to a character class.
_CLASS_BY_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
    "Z": "space",
}


def base_counts(texts: pa.StringArray, words: Words) -> dict[str, np.ndarray]:
    """Compute these counts for each text:

    - `n_words` and `word_chars`: words, and the code points in them;
    - `n_symbols`: characters in `SYMBOLS`;
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    - `n_repeat_words`: words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once in the text.
    """
    points, offsets = code_points(words.vocabulary)
    num_lines, num_distinct_lines = _line_counts(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(np.diff(offsets)),
        "n_symbols": words.total(
            segment_sum(map_code_points(points, SYMBOLS.count), offsets)
        ),
        "n_lines": num_lines,
        "n_dup_lines": num_lines - num_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
    }


def character_histograms(texts: pa.StringArray, words: Words) -> np.ndarray:
    """Return one row per text with its character count for each of `CHARACTER_CLASSES`."""
    points, offsets = code_points(words.vocabulary)
    classes = map_code_points(points, _character_class)
    counts = words.total(
        build_histograms(
            offsets_to_segment_ids(offsets),
            classes,
            len(words.vocabulary),
            len(CHARACTER_CLASSES),
        )
    )
    counts[:, CHARACTER_CLASSES.index("space")] += pc.utf8_length(
        texts
    ).to_numpy() - counts.sum(axis=1)
    return counts


def distinct_counts(
    text_indices: np.ndarray, codes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the distinct codes in each text."""
    pairs = np.sort(text_indices << 32 | codes)
    return np.bincount(pairs[find_run_offsets(pairs)[:-1]] >> 32, minlength=num_texts)


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if character in SYMBOLS:
        name = "symbol"
    elif character in "!?":
        name = "exclamation"
    else:
        name = _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
            category[0], "other"
        )
    return CHARACTER_CLASSES.index(name)


def _line_counts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines))
    text_indices = pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy()
    codes = lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    return np.bincount(text_indices, minlength=len(texts)), distinct_counts(
        text_indices, codes, len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, is_full_window = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(is_full_window)
    # Add the text index so that identical n-grams in different texts get different keys.
    keys = (hashes + words.owners.astype(np.uint64))[starts]
    order = np.argsort(keys)
    ngram_counts = np.diff(find_run_offsets(keys[order]))
    repeated_starts = starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return segment_sum(is_covered, words.bounds)
