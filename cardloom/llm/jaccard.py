"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated by `digest`. The `shingles` module assigns the distinct sets to candidate groups
that cover every similar pair, and signature trees find similarity edges within tiles of bounded size. Each tile emits
only enough edges to connect its components, never all pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.shingles import row_key, build_shingle_profiles, build_shingle_sets
from cardloom.llm.signature_tree import merge_similar
from cardloom.llm.texts import sanitized_text
from cardloom.operators.graph import connected_components
from cardloom.operators.joins import lookup_join, prefilter_by_bitmap
from cardloom.operators.ranking import first_per_group
from cardloom.storage.workspace import materialize, materialize_with_metrics

# Fixed per-set comparison overhead, measured in shingles and added to each set's weight.
_SET_WEIGHT = 512
# Sets per block: the target when it needs no extra replication, and the minimum regardless of set size.
_SMALL_BLOCK_SETS, _LEAST_BLOCK_SETS = 48, 8


def near_duplicate_classes(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    block_weight: int = 2**19,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document's shingles are the distinct runs of `shingle_size` words in its full `text`, with A to Z lowercased;
    a shorter text is one shingle. Two documents are connected if their Jaccard similarity is at least `threshold`.
    Shingles are compared by 64-bit hashes, which is the only approximation. A task holds two blocks at a time, each
    with about `block_weight` shingles or a few very long texts.

    A text that is null or has no words has no shingles and matches nothing. Each row is a separate document, even with
    a duplicate id. Rows with a null id form edges but don't determine the component id. Other columns are ignored.
    """
    clusters = _assign_classes(docs, shingle_size, threshold, block_weight)
    return clusters.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    block_weight: int = 2**19,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `near_duplicate_classes`, preserving all columns.

    Ties between texts with the same id are broken by hash. If both id and text match, an arbitrary row is kept.
    """
    clusters = _assign_classes(docs, shingle_size, threshold, block_weight)
    representative_keys = clusters.filter(
        F.col("row_key") == F.col("first.row_key")
    ).select("row_key")
    unique_rows = first_per_group(
        docs.select(F.struct("*").alias("row"), row_key()), ["row_key"], [F.lit(0)]
    )
    return unique_rows.join(
        representative_keys.distinct(), "row_key", "left_semi"
    ).select("row.*")


def _assign_classes(
    docs: DataFrame, shingle_size: int, threshold: float, block_weight: int
) -> DataFrame:
    """Return each row's shingle profile, with its cluster's representative row in `first`."""
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    profiles = materialize(build_shingle_profiles(docs, shingle_size, exact_threshold))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    distinct_sets = materialize(
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            (F.first("n_shingles") + _SET_WEIGHT).alias("weight"),
            F.first("groups").alias("groups"),
        )
    )
    members = distinct_sets.select(
        "digest", "first.row_key", "weight", F.explode("groups").alias("group")
    )
    labels = _find_components(
        docs, members, shingle_size, exact_threshold, block_weight
    )

    labelled = _attach_labels(distinct_sets.select("digest", "first"), labels)
    representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
    assignments = lookup_join(labelled.drop("first"), representatives, ["label"]).drop(
        "label"
    )
    return lookup_join(profiles, assignments, ["digest"]).withColumn(
        "first", F.coalesce("first", sort_key)
    )


def _attach_labels(sets: DataFrame, labels: DataFrame) -> DataFrame:
    joined = lookup_join(sets, labels.toDF("digest", "label"), ["digest"])
    return joined.withColumn("label", F.coalesce("label", "digest"))


def _find_components(
    docs: DataFrame,
    members: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    block_weight: int,
) -> DataFrame:
    """Return connected component labels for the sets that have at least one similarity edge.

    A group too large for one task is first hash-partitioned into blocks with two different seeds, which connects a
    large cluster of near-duplicates in linear time. Only members outside the group's largest component then need to
    be compared with all the others.
    """

    def count_blocks(weight: Column, n: Column, max_sets: Column) -> Column:
        return F.ceil(
            F.least(
                F.greatest(weight / block_weight, n / max_sets), n / _LEAST_BLOCK_SETS
            )
        )

    def assign_block(count_col: str, seed: Column) -> Column:
        return F.pmod(F.xxhash64(seed, "digest"), count_col)

    weight = F.col("weight")
    n = F.col("n")
    target_sets = F.lit(_SMALL_BLOCK_SETS)
    totals = F.sum(weight).alias("weight"), F.count("*").alias("n")
    group_sizes = members.groupBy("group").agg(*totals).filter(n > 1)
    candidates = lookup_join(
        members,
        group_sizes.select(
            "group", count_blocks(weight, n, target_sets).alias("blocks")
        ),
        ["group"],
        "inner",
    )
    members, metrics = materialize_with_metrics(
        candidates, in_large=F.count_if(F.col("blocks") > 1)
    )
    replicas = members.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    tile = F.array("group", "cut", assign_block("blocks", F.col("cut"))).alias("tile")
    edges = _find_similarity_edges(
        docs,
        replicas.select("row_key", F.col("digest").alias("label"), tile),
        shingle_size,
        threshold,
    )
    labels = connected_components(edges)
    if not metrics["in_large"]:
        return labels

    large_group_members = _attach_labels(members.filter(F.col("blocks") > 1), labels)
    components = large_group_members.groupBy("group", "label").agg(*totals)
    largest = F.max(F.struct(weight, n, "label"))
    n_rest = F.nullifzero(F.sum(n) - largest["n"])
    block_counts = components.groupBy("group").agg(
        largest["label"].alias("main"),
        count_blocks(
            largest["weight"], largest["n"], F.greatest(n_rest, target_sets)
        ).alias("main_blocks"),
        count_blocks(F.sum(weight) - largest["weight"], n_rest, n_rest).alias(
            "rest_blocks"
        ),
    )
    unresolved = lookup_join(
        large_group_members,
        block_counts.filter(F.col("rest_blocks") > 0),
        ["group"],
        "inner",
    )
    in_largest = F.col("label") == F.col("main")
    rest_blocks = F.col("rest_blocks")
    seed = F.lit(0)
    block_id = F.when(
        in_largest, rest_blocks + assign_block("main_blocks", seed)
    ).otherwise(assign_block("rest_blocks", seed))
    n_paired_blocks = F.when(in_largest, rest_blocks).otherwise(
        rest_blocks + F.col("main_blocks")
    )
    block_pairs = unresolved.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    tile = F.array(
        "group", F.least(block_id, "other"), F.greatest(block_id, "other")
    ).alias("tile")
    new_edges, metrics = materialize_with_metrics(
        _find_similarity_edges(
            docs, block_pairs.select("row_key", "label", tile), shingle_size, threshold
        )
    )
    return (
        connected_components(labels.toDF("left", "right").union(new_edges))
        if metrics["rows"]
        else labels
    )


def _find_similarity_edges(
    docs: DataFrame, assignments: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Join texts to their tile `assignments` (row_key, label, tile) and return the similarity edges between labels."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].combine_chunks().dictionary_encode()
        old_codes = labels.indices.to_numpy()
        new_codes = merge_similar(
            build_shingle_sets(tile["text"].combine_chunks(), shingle_size),
            old_codes,
            threshold,
        )
        changed_codes, first_indices = np.unique(
            old_codes[old_codes != new_codes], return_index=True
        )
        endpoints = {
            "left": changed_codes,
            "right": new_codes[old_codes != new_codes][first_indices],
        }
        return pa.table(
            {name: labels.dictionary.take(codes) for name, codes in endpoints.items()}
        )

    assignments = materialize(assignments)
    key = F.xxhash64("row_key").alias("key")
    prefiltered = prefilter_by_bitmap(
        docs.select(row_key(), "text").select("*", key), assignments.select(key), "key"
    )
    texts = first_per_group(prefiltered, ["row_key"], [F.lit(0)])
    tiles = texts.join(assignments, "row_key").select("tile", "label", sanitized_text())
    return tiles.groupBy("tile").applyInArrow(
        find_tile_edges, "left binary, right binary"
    )
