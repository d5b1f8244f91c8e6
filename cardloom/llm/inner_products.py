"""Exact top-k maximum inner product search.

Items are partitioned into blocks by descending norm. Searching the first block gives each query a score threshold, and
the query is then routed only to blocks whose norms are large enough to reach it. Each task handles one tile: a query
block paired with an item block. Within a tile, items are rotated onto their singular vectors, so that the leading
components dominate the inner product, and pruned by the Cauchy-Schwarz inequality (Li, Chan, Yiu and Mamoulis,
"FEXIPRO", 2017). Floating point is used only for pruning, with a margin; every returned or ranked score is an exact
integer.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardloom.llm.arrays import find_run_offsets, offsets_to_segment_ids
from cardloom.operators.ranking import top_per_group
from cardloom.storage.workspace import materialize, materialize_with_metrics

# Fraction of the items' squared norm captured by the leading components, which are multiplied for every pair.
_HEAD_ENERGY = 0.9
_QUERIES_AT_ONCE, _ITEMS_AT_ONCE = 256, 1024
_MARGIN = 1e-9
# Norms are bucketed into log-scale bands about 3% wide, giving fewer than 1,000 bands below 2^32.
_BANDS_PER_LOG = 32
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(scale * x) for each component x of `embedding`.

    Rows are dropped if the id, the vector or a component is null, if a component isn't finite, or if the norm is so
    large that inner products could overflow 64 bits. For duplicate ids, the greatest vector in array order is kept.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null, NaN and infinity all make this sum fail the comparison.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    vectors = valid.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int = 20, block_values: int = 2**22
) -> DataFrame:
    """Return the top `k` items per query by inner product: `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs must match the output of `quantize_embeddings`; other columns are ignored. An item with the query's
    own id is excluded. Ties go to the smaller id, and a query with fewer than `k` candidates gets them all. Shorter
    vectors are zero-padded. The result is empty if either input is. A block holds about `block_values` components.
    """
    width = F.max(F.size("vector"))
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    ).alias("norm")
    queries, query_metrics = materialize_with_metrics(
        queries.select("vec_id", "vector", norm), width=width
    )
    items, item_metrics = materialize_with_metrics(
        items.select("vec_id", "vector", norm), width=width
    )
    dimensions = max(query_metrics["width"] or 0, item_metrics["width"] or 0, 1)
    block_rows = math.ceil(block_values / dimensions)
    parallelism = min(
        items.sparkSession.sparkContext.defaultParallelism,
        1 + query_metrics["rows"] // _QUERIES_AT_ONCE,
    )
    query_blocks = max(
        1 + query_metrics["rows"] * max(dimensions, k) // block_values, parallelism
    )

    # Hash each item to a position within its band, which orders the blocks by norm without a sort.
    count_at_or_above = _build_band_counter(items)
    band = _norm_band(F.col("norm"))
    position = count_at_or_above(band + 1) + F.pmod(
        F.xxhash64("vec_id"), count_at_or_above(band) - count_at_or_above(band + 1)
    )
    items = items.withColumn("item_block", F.floor(position / block_rows))
    is_first_block = F.col("item_block") == 0
    threshold = F.col("to_beat")

    initial_probes = queries.withColumns(
        {"item_block": F.lit(0).cast("long"), "to_beat": F.lit(-math.inf)}
    )
    hits = _top_k_hits(
        _search_tiles(
            initial_probes, items.where(is_first_block), query_blocks, dimensions, k
        ),
        k,
    )
    if item_metrics["rows"] <= block_rows:
        return hits

    hits = materialize(hits)
    kth_scores = (
        hits.where(F.col("rank") == k)
        .select("query_id", F.col("score").cast("double"))
        .toDF("vec_id", "to_beat")
    )
    probes = queries.join(kth_scores, "vec_id", "left").withColumn(
        "to_beat", F.coalesce(threshold, F.lit(-math.inf))
    )
    min_norm = F.when(
        threshold > 0, (1 - _MARGIN) * threshold / F.col("norm")
    ).otherwise(0.0)
    last_block = F.floor((count_at_or_above(_norm_band(min_norm)) - 1) / block_rows)
    probes = probes.withColumn(
        "item_block", F.explode(F.sequence(F.lit(0), last_block))
    ).where(~is_first_block)
    remaining_hits = _search_tiles(
        probes, items.where(~is_first_block), query_blocks, dimensions, k
    )
    return _top_k_hits(hits.drop("rank").union(remaining_hits), k)


def _norm_band(norm: Column) -> Column:
    return F.ceil(_BANDS_PER_LOG * F.log1p(norm)).cast("int")


def _build_band_counter(items: DataFrame) -> Callable[[Column], Column]:
    """Return a function that maps a norm band to the number of items in that band or higher."""
    counts = dict(items.groupBy(_norm_band(F.col("norm"))).count().collect())
    cumulative_counts = np.cumsum(
        [counts.get(band, 0) for band in range(max(counts, default=0), -1, -1)]
    )[::-1]
    lookup = F.from_json(F.lit(str(cumulative_counts.tolist())), "array<long>")
    return lambda band: F.zeroifnull(F.get(lookup, band))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _search_tiles(
    queries: DataFrame, items: DataFrame, query_blocks: int, dimensions: int, k: int
) -> DataFrame:
    """For each query row, return the top `k` items in its `item_block` that meet its `to_beat` score threshold."""

    def search_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        hit_batches = []
        if query_table.num_rows and item_table.num_rows:
            index = NormSortedItems(*_to_matrix(item_table, dimensions))
            for start in range(0, query_table.num_rows, _QUERIES_AT_ONCE):
                batch = query_table.slice(start, _QUERIES_AT_ONCE)
                hits = index.search(
                    *_to_matrix(batch, dimensions), k, batch["to_beat"].to_numpy()
                )
                hit_batches.append(pa.record_batch(list(hits), _HITS_SCHEMA))
        return pa.Table.from_batches(hit_batches, _HITS_SCHEMA)

    # Replicate each item block only for the query blocks that probe it.
    tile_keys = ["query_block", "item_block"]
    left = queries.withColumn(
        "query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))
    )
    tiles, metrics = materialize_with_metrics(left.select(*tile_keys).distinct())
    right = items.join(tiles, "item_block")
    # Set the partition count explicitly, or Spark would coalesce tiles by data size, which understates their cost.
    left, right = (
        side.repartition(min(1 + 2 * metrics["rows"], 2**16), *tile_keys)
        for side in (left, right)
    )
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(search_tile, from_arrow_schema(_HITS_SCHEMA))
    )


class NormSortedItems:
    """One block of items sorted by descending norm. `verified` counts the unpruned pairs that were scored exactly."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.norms = norms[order]
        # The R factor of the QR has the items' singular values and right singular vectors, at a fraction of the size.
        _, singular_values, vh = np.linalg.svd(
            np.linalg.qr(self.vectors.astype(float), mode="r"), full_matrices=False
        )
        energy = np.cumsum(singular_values**2)
        self.rotation = vh.T
        self.head = 1 + np.searchsorted(energy, _HEAD_ENERGY * energy[-1])
        self.bounding = self._bounding(self.vectors)
        self.verified = 0

    def _bounding(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated components and residual norm. Dot products of these rows upper-bound scores."""
        rotated = vectors @ self.rotation
        return np.column_stack(
            [rotated[:, : self.head], np.linalg.norm(rotated[:, self.head :], axis=1)]
        )

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_score: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, item ids and scores of each query's top `k` items in this block.

        Scores below `min_score` may be omitted. An item with a greater id than a query's k-th hit loses ties, so it
        must score at least 1 higher. This prunes large groups of duplicate vectors, whose upper bounds would all
        just meet the threshold.
        """
        norms = np.linalg.norm(queries, axis=1)
        bound_vectors = self._bounding(queries)
        thresholds = np.full(len(ids), min_score)
        kth_ids = np.full(len(ids), np.iinfo(np.int64).max)
        hits = np.empty((3, 0), np.int64)
        start, batch_size = 0, min(2 * k, _ITEMS_AT_ONCE)
        while start < len(self.ids):
            max_scores = norms * self.norms[start]
            cutoffs = thresholds - _MARGIN * max_scores
            active = np.flatnonzero(max_scores >= cutoffs)
            if not len(active):
                break
            batch = slice(start, start + batch_size)
            upper_bounds = bound_vectors[active] @ self.bounding[batch].T
            upper_bounds -= self.ids[batch] > kth_ids[active, None]
            rows, columns = np.divmod(
                np.flatnonzero(upper_bounds >= cutoffs[active, None]),
                upper_bounds.shape[1],
            )
            scores = _exact_products(
                queries[active], self.vectors[batch], rows, columns
            )
            self.verified += len(scores)

            query_indices = active[rows]
            item_ids = self.ids[batch][columns]
            is_candidate = (scores >= cutoffs[query_indices]) & (
                item_ids != ids[query_indices]
            )
            hits = np.hstack(
                [hits, np.stack([query_indices, item_ids, scores])[:, is_candidate]]
            )
            hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
            offsets = find_run_offsets(hits[0])
            ranks = np.arange(hits.shape[1]) - offsets[offsets_to_segment_ids(offsets)]
            to_update, new_kth_ids, kth_scores = hits[
                :, (ranks == k - 1) & (hits[2] >= thresholds[hits[0]])
            ]
            thresholds[to_update], kth_ids[to_update], hits = (
                kth_scores,
                new_kth_ids,
                hits[:, ranks < k],
            )
            start = start + batch_size
            batch_size = min(2 * batch_size, _ITEMS_AT_ONCE)
        return ids[hits[0]], hits[1], hits[2]


def _exact_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = 1 + 2**20 // left.shape[1]
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum("ij,ij->i", left[rows[batch]], right[columns[batch]])
    return scores


def _to_matrix(rows: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return rows["vec_id"].to_numpy(), matrix
