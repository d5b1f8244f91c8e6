"""Whole texts in slices of bounded size, with their words as integer codes.

Whatever depends on a word alone is worked out once per distinct word of a slice, and then gathered by code.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardloom.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    from_binary,
    offsets_to_segment_ids,
    segment_sum,
)

SLICE_BYTES = 4 * 2**20
# A row counts as so many bytes besides its text, which keeps a slice at or below 2^15 rows.
_ROW_BYTES = 128


def sanitized_text() -> Column:
    """The column `text` as valid UTF-8, with null as the empty text."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def split_by_bytes(texts: pa.StringArray, size: int) -> Iterator[slice]:
    """Consecutive ranges of the texts with about `size` bytes each. No text is ever cut."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
    return starmap(slice, pairwise(find_run_offsets(starts // size).tolist()))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in stretches with about `SLICE_BYTES` of `text`."""
    for batch in batches:
        for stretch in split_by_bytes(batch["text"], SLICE_BYTES):
            yield batch[stretch]
            # Arrow would keep what the slice has freed, where numpy can't use it.
            pa.default_memory_pool().release_unused()


def slice_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.StringArray]]:
    """Slices of `text` that each have one value of `lang`."""
    for batch in batches:
        for language in pc.unique(batch["lang"]).drop_null():
            for rows in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                yield language.as_py(), rows["text"]


def with_text_metrics(
    docs: DataFrame, measure: Callable[[pa.StringArray], dict], schema: str
) -> DataFrame:
    """`docs` with the columns of `schema`, which `measure` gives for a slice of texts. They replace their namesakes."""
    fields = StructType.fromDDL(schema)
    kind = to_arrow_type(fields)

    @F.arrow_udf(fields)
    def measure_texts(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], kind)]
        for rows in slice_batches(pa.table({"text": texts}).to_batches()):
            found = measure(rows["text"])
            parts.append(
                pa.StructArray.from_arrays(
                    [pa.array(found[f.name], f.type) for f in kind], fields=list(kind)
                )
            )
        return pa.concat_arrays(parts)

    measured = measure_texts(sanitized_text())
    return docs.withColumns({name: measured[name] for name in fields.names})


def code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all the strings, and their bounds."""
    joined = from_binary(strings, np.uint8)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def map_code_points(points: np.ndarray, function: Callable[[str], int]) -> np.ndarray:
    """`function` of every code point, called once for each that occurs."""
    table = np.bincount(points)
    present = np.flatnonzero(table)
    table[present] = [function(chr(point)) for point in present]
    return table[points]


class Words(NamedTuple):
    """The words of some texts. A word is a run of anything but the space and the characters from tab to return."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        lists = pc.ascii_split_whitespace(texts)
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = lengths_to_offsets(lists.value_lengths().to_numpy())
        # White space at either end of a text leaves an empty piece.
        empty = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty),
            bounds - np.searchsorted(empty, bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)

    @property
    def frequencies(self) -> np.ndarray:
        """How often each entry of the vocabulary occurs in all the texts."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a value, or a row of values, given per entry of the vocabulary."""
        if per_word.ndim == 1:
            return segment_sum(per_word[self.codes], self.bounds)
        return np.column_stack(
            [self.total(np.ascontiguousarray(column)) for column in per_word.T]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, a 64-bit hash of up to `width` words from it on, and whether its text had that many left."""
        spelled = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        own = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
        )[self.codes]
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(own))
        hashes = own.copy()
        for step in range(1, width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
            hashes[:-step] += own[step:] * (left[:-step] > step)
        return hashes, left >= width
