"""Training sequence packing with best-fit decreasing. Documents that fit the context window are never split.

Follows Ding et al., "Fewer truncations improve language modeling", 2024. Chunks are partitioned into groups of
bounded size and packed in parallel, at the cost of about one extra partially filled sequence per group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, to_binary
from cardloom.llm.bpe import ID_TYPE, broadcast_codec
from cardloom.llm.texts import slice_batches, sanitized_text
from cardloom.storage.workspace import materialize_with_metrics

CONTEXT_LENGTH = 4096


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split into chunks of `window` tokens plus any remainder.

    Each chunk has `doc_id`, `start`, `length`, `ids` and `doc_tokens` (the document's total token count). A null or
    empty text yields one chunk containing only `eos_id`. Rows with null or duplicate ids are also chunked. Other
    columns are ignored.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in slice_batches(batches):
            ids, token_offsets = codec.encode(batch["text"])
            ids = np.insert(ids, token_offsets[1:], eos_id)
            doc_lengths = np.diff(token_offsets) + 1
            chunk_offsets = lengths_to_offsets((doc_lengths + window - 1) // window)
            doc_indices = offsets_to_segment_ids(chunk_offsets)
            starts = (np.arange(len(doc_indices)) - chunk_offsets[doc_indices]) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": to_binary(ids, lengths_to_offsets(lengths)),
                    "doc_tokens": doc_lengths[doc_indices],
                }
            )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        chunk_partition, schema
    )


def pack_chunks(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, group_pieces: int = 2**15
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`. Chunks within a sequence are contiguous from offset 0.

    Sequence ids are unique but not consecutive. Ties on `length` are broken by `doc_id` and `start`. Chunks are
    partitioned by input position, so duplicate rows and ids cause no skew and the result is deterministic for the
    same input files. The added columns are overwritten if present; all others pass through. Empty input returns an
    empty DataFrame. Raises ValueError if a length is null or not between 1 and `window`.
    """
    rows = chunks.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    valid_count = F.count_if(F.col("row.length").between(1, window))
    materialized, metrics = materialize_with_metrics(
        rows.withColumn("serial", F.monotonically_increasing_id()), fitting=valid_count
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(f"pieces must have 1 to {window} tokens")
    num_groups = 1 + metrics["rows"] // group_pieces

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFitBins(window)
        for batch in batches:
            bin_ids, offsets = np.array(
                [bins.place(n) for n in batch["row"].field("length").to_pylist()]
            ).T
            sequence_ids = bin_ids * num_groups + batch["group"].to_numpy()
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    # Spark sorts each partition and streams it to the packer, so a task holds only the current batch's token ids.
    grouped = materialized.select(
        "row",
        F.pmod(F.xxhash64("serial"), F.lit(num_groups)).cast("int").alias("group"),
    )
    sorted_chunks = grouped.repartitionById(num_groups, "group").sortWithinPartitions(
        F.desc("row.length"), "row.doc_id", "row.start"
    )
    schema = rows.withColumns(
        dict.fromkeys(("sequence_id", "offset"), F.lit(None).cast("long"))
    ).schema
    return sorted_chunks.mapInArrow(pack_partition, schema.toNullable()).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids` padded to `window`, `n_tokens` before padding, and `pieces`."""
    chunk = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk)).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            token_ids,
            window * ID_TYPE.itemsize,
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


class BestFitBins:
    """Bins indexed by remaining capacity, with a segment tree that finds the best fit in logarithmic time.

    Leaf r stores r if any bin has exactly that remaining capacity. Internal nodes store the maximum of their children.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._opened = 0
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the fullest bin that fits it, opening a new bin if needed. Return the bin id and offset."""
        if self._tree[1] >= length:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            free_space = node - self._leaves
            bin_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self._window, self._opened
            self._opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._window - free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
