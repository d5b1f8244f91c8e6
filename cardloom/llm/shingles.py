"""Shingling and candidate grouping, such that every pair of similar documents shares at least one group.

With all shingles ordered by ascending frequency, two sets with similarity t must share one of the first
n - ceil(t n) + 1 shingles of each (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Each shingle is assigned
to the group of the first document containing it, and a document belongs to the groups of its prefix shingles. Most
prefixes contain only unique shingles, so most documents belong to no group. Boilerplate is too frequent to appear in
a prefix. Near-duplicates share their shingles with the same few documents, so they belong to only a few groups.

Frequencies are exact and are computed without shuffling any text. Each slice of documents packs its distinct shingles
into hash buckets, which aggregate the counts and return the shingles that occur at least twice. A bucket receives one
entry per shingle and slice, regardless of how many documents contain the shingle.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardloom.llm.arrays import (
    find_run_offsets,
    from_binary,
    offsets_to_segment_ids,
    to_binary,
)
from cardloom.llm.texts import Words, slice_batches, sanitized_text

# Each bucket counts the shingles of about _BUCKET_BYTES of text. Buckets are assigned to tasks round-robin.
_BUCKET_BYTES, _MOST_TASKS = 12 * 2**20, 2**17
_ROW_KEY_TYPE = pa.struct({"id_hash": pa.int64(), "text_hash": pa.int64()})
_DOCUMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "row_key": _ROW_KEY_TYPE,
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
    }
)
# Per-slice state needed after the counts are merged: its documents, and every occurrence of a shingle but the first.
_SLICE_MANIFEST_TYPE = pa.struct(
    {"documents": pa.list_(_DOCUMENT_TYPE), "keys": pa.binary(), "holders": pa.binary()}
)
_ROUTING_FIELDS = {
    "bucket": pa.int32(),
    "slice": pa.int64(),
    "roster": _SLICE_MANIFEST_TYPE,
}
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    _ROUTING_FIELDS | dict.fromkeys(("keys", "holders", "counts"), pa.binary())
)
_MERGED_COUNTS_SCHEMA = pa.schema(
    _ROUTING_FIELDS
    | dict.fromkeys(("keys", "holders", "totals", "groups"), pa.binary())
)
_PROFILES_SCHEMA = pa.schema(
    [*_DOCUMENT_TYPE, pa.field("groups", pa.list_(pa.int64()))]
)


def row_key() -> Column:
    """Return a join key for looking up a row's text, even when ids are null or duplicated."""
    return F.struct(
        F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")
    ).alias("row_key")


def build_shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text without words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, _ = words.windows(width)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        doc_hashes = np.sort(hashes[start : max(end - width + 1, min(start + 1, end))])
        shingle_sets.append(doc_hashes[find_run_offsets(doc_hashes)[:-1]])
    return shingle_sets


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `n_shingles`, shingle set `digest` and candidate `groups`."""
    text_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    num_buckets = max(
        1 + text_bytes // _BUCKET_BYTES,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    texts = docs.select(F.col("doc_id").cast("long"), row_key(), sanitized_text())
    # Sort so that a retried task produces the same slices regardless of input row order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "row_key")
    partial_counts = sorted_texts.mapInArrow(
        lambda batches: _count_slice_shingles(batches, width, num_buckets),
        from_arrow_schema(_PARTIAL_COUNTS_SCHEMA),
    )
    by_bucket = partial_counts.repartitionById(
        min(num_buckets, _MOST_TASKS), "bucket"
    ).groupBy("bucket")
    merged_counts = by_bucket.applyInArrow(
        _merge_shingle_counts, from_arrow_schema(_MERGED_COUNTS_SCHEMA)
    )
    return merged_counts.groupBy("slice").applyInArrow(
        lambda table: _build_slice_profiles(table, threshold),
        from_arrow_schema(_PROFILES_SCHEMA),
    )


def _count_slice_shingles(
    batches: Iterator[pa.RecordBatch], width: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice and bucket, with each shingle's key, first document and count within the slice.

    Keys are 32 bits within a bucket. Colliding shingles are counted and grouped as one, which causes no false negatives.
    """
    for slice_index, batch in enumerate(slice_batches(batches)):
        slice_id = TaskContext.get().partitionId() << 20 | slice_index
        shingle_sets = build_shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = np.concatenate(shingle_sets)
        keys = ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )
        order = np.argsort(keys, kind="stable")
        keys, doc_indices = (
            keys[order],
            np.repeat(np.arange(len(shingle_sets), dtype=np.uint16), sizes)[order],
        )
        run_offsets = find_run_offsets(keys)
        first_indices = run_offsets[:-1]

        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], batch["row_key"], sizes, digests], _DOCUMENT_TYPE.names
        )
        duplicates = (
            [np.delete(values, first_indices).tobytes()]
            for values in (keys, doc_indices)
        )
        document_list = pa.ListArray.from_arrays([0, len(shingle_sets)], documents)
        manifest = pa.StructArray.from_arrays(
            [document_list, *duplicates], _SLICE_MANIFEST_TYPE.names
        ).cast(_SLICE_MANIFEST_TYPE)

        # Attach the manifest to exactly one of the slice's output rows.
        manifest_bucket = xxhash.xxh3_64_intdigest(str(slice_id).encode()) % num_buckets
        bucket_ids = keys[first_indices] >> 32
        used_buckets = np.union1d(
            bucket_ids[find_run_offsets(bucket_ids)[:-1]], [manifest_bucket]
        )
        offsets = np.append(np.searchsorted(bucket_ids, used_buckets), len(bucket_ids))
        entries = (
            keys[first_indices].astype(np.uint32),
            doc_indices[first_indices],
            np.diff(run_offsets).clip(max=255).astype(np.uint8),
        )
        routing_columns = [
            used_buckets,
            np.full(len(used_buckets), slice_id),
            manifest.take(
                pa.array(0 * used_buckets, mask=used_buckets != manifest_bucket)
            ),
        ]
        yield pa.record_batch(
            [*routing_columns, *(to_binary(values, offsets) for values in entries)],
            _PARTIAL_COUNTS_SCHEMA,
        )


def _merge_shingle_counts(questions: pa.Table) -> pa.Table:
    """Filter each row of partial counts to shingles occurring at least twice overall, adding their totals and groups."""
    questions = questions.sort_by("slice")
    keys, offsets = from_binary(questions["keys"], np.uint32)
    doc_indices = from_binary(questions["holders"], np.uint16)[0]
    counts = from_binary(questions["counts"], np.uint8)[0]
    # Sorting keys with their positions in the low bits is several times faster than a stable argsort.
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    equals_next = np.diff(indexed_keys >> 32) == 0
    is_shared = counts[order] > 1
    is_shared[1:] |= equals_next
    is_shared[:-1] |= equals_next
    order = order[is_shared]

    run_offsets = find_run_offsets(keys[order])
    first_indices = order[run_offsets[:-1]]
    totals = (
        np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
        .clip(max=2**32 - 1)
        .astype(np.uint32)
    )
    groups = (
        questions["slice"].to_numpy()[
            np.searchsorted(offsets, first_indices, "right") - 1
        ]
        << 16
        | doc_indices[first_indices]
    )
    inverse_order = np.argsort(order)
    shared_indices = order[inverse_order]
    run_ids = offsets_to_segment_ids(run_offsets)[inverse_order]
    # Keys are now only needed to look up duplicates within a slice. Zero the rest so that they compress well.
    entries = (
        keys[shared_indices] * (counts[shared_indices] > 1),
        doc_indices[shared_indices],
        totals[run_ids],
        groups[run_ids],
    )
    packed = [
        to_binary(values, np.searchsorted(shared_indices, offsets))
        for values in entries
    ]
    return pa.table(
        [*questions.select(list(_ROUTING_FIELDS)).columns, *packed],
        schema=_MERGED_COUNTS_SCHEMA,
    )


def _build_slice_profiles(merged_counts: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the documents of one slice, each with the groups of the shared shingles in its prefix."""
    manifest = merged_counts["roster"].drop_null().combine_chunks()
    documents = manifest.field("documents").flatten()
    sizes = documents.field("n_shingles").to_numpy()
    merged_counts = merged_counts.drop_columns("roster")
    keys, offsets = from_binary(merged_counts["keys"], np.uint32)
    keys = (
        merged_counts["bucket"]
        .to_numpy()
        .astype(np.int64)[offsets_to_segment_ids(offsets)]
        << 32
        | keys
    )
    totals, groups = (
        from_binary(merged_counts["totals"], np.uint32)[0],
        from_binary(merged_counts["groups"], np.int64)[0],
    )

    duplicate_indices = pc.index_in(
        from_binary(manifest.field("keys"), np.int64)[0], pa.array(keys)
    ).to_numpy()
    totals, groups = (
        np.concatenate([values, values[duplicate_indices]])
        for values in (totals, groups)
    )
    packed = merged_counts["holders"], manifest.field("holders")
    doc_indices = np.concatenate([from_binary(part, np.uint16)[0] for part in packed])

    # The prefix excludes the ceil(t n) - 1 most frequent shingles.
    order = np.lexsort((groups, totals, doc_indices))
    doc_indices, groups = doc_indices[order], groups[order]
    rank_from_end = np.cumsum(np.bincount(doc_indices, minlength=len(sizes)))[
        doc_indices
    ] - np.arange(len(doc_indices))
    in_prefix = (
        rank_from_end * threshold.denominator
        >= sizes[doc_indices] * threshold.numerator
    )
    memberships = pa.table(
        {"holder": doc_indices[in_prefix], "group": groups[in_prefix]}
    )
    memberships = (
        memberships.group_by(["holder", "group"], use_threads=False)
        .aggregate([])
        .sort_by("holder")
    )
    offsets = np.searchsorted(
        memberships["holder"].to_numpy(), np.arange(len(sizes) + 1)
    )
    group_lists = pa.ListArray.from_arrays(
        offsets, memberships["group"].combine_chunks()
    )
    return pa.table([*documents.flatten(), group_lists], schema=_PROFILES_SCHEMA)
