"""Test exact top-k inner product search against a brute-force implementation."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from cardloom.llm import inner_products
from cardloom.llm.inner_products import (
    NormSortedItems,
    quantize_embeddings,
    top_inner_products,
)
from cardloom.llm.queries import nearest_vectors
from cardloom.operators.joins import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_table_rows, values


def brute_force_top_k(
    queries: dict[int, list[int]], items: dict[int, list[int]], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in sorted(queries.items()):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, item)), item_id)
            for item_id, item in items.items()
            if item_id != query_id
        )
        hits += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(scored[:k], 1)
        ]
    return hits


def vectors(spark, vectors_by_id: dict[int, list[int]]):
    return create_small_df(
        spark, vectors_by_id.items(), "vec_id long, vector array<long>"
    )


@pytest.mark.parametrize("largest", [1, 50, 10**9])
def test_many_blocks_with_ties_and_large_scores(spark, largest):
    rng = np.random.default_rng(largest)
    items = dict(enumerate(rng.integers(-largest, largest + 1, (600, 6)).tolist()))
    items |= {n: items[0] for n in range(600, 900)} | {900: [0] * 6}
    queries = {n: items[n] for n in range(0, 901, 30)}
    result_df = top_inner_products(
        vectors(spark, queries), vectors(spark, items), k=7, block_values=200
    )
    assert values(result_df) == brute_force_top_k(queries, items, 7)


def test_bounds_prune_most_pairs():
    rng = np.random.default_rng(0)
    scales = rng.lognormal(5, 0.5, (20_000, 1))
    spectrum = 0.8 ** np.arange(32)
    matrix = (rng.standard_normal((20_000, 32)) * spectrum * scales).astype(int)
    index = NormSortedItems(np.arange(20_000), matrix)
    _, _, scores = index.search(np.arange(-50, 0), matrix[:50], 10)
    assert (
        scores.reshape(50, 10).tolist()
        == np.sort(matrix[:50] @ matrix.T)[:, :-11:-1].tolist()
    )
    assert index.verified < 0.02 * 50 * 20_000


@pytest.mark.parametrize("length", [0, 1])
def test_duplicate_vectors_are_pruned_by_id(length):
    rng = np.random.default_rng(2)
    directions = rng.standard_normal((30_000, 32))
    matrix = np.floor(
        64 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(int)
    matrix[::3] = length * matrix[0]
    ids = rng.permutation(30_000)
    index = NormSortedItems(ids, matrix)
    _, neighbour_ids, _ = index.search(ids[:1], matrix[:1], 10)
    assert (
        neighbour_ids.tolist()
        == ids[1:][np.lexsort((ids[1:], -matrix[1:] @ matrix[0]))][:10].tolist()
    )
    assert index.verified < 2000


def test_queries_skip_low_norm_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((2000, 4)) * rng.lognormal(4, 1, (2000, 1))
    items = dict(enumerate(matrix.astype(int).tolist()))
    queries = {n: items[n] for n in range(40)}
    with patch.object(
        inner_products, "_search_tiles", wraps=inner_products._search_tiles
    ) as search_spy:
        result_df = top_inner_products(
            vectors(spark, queries), vectors(spark, items), k=10, block_values=160
        )
    assert values(result_df) == brute_force_top_k(queries, items, 10)
    assert 0 < search_spy.call_args.args[0].count() < 40 * 50 / 10


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (2, [0.0]),
        (3, []),
        (4, [0.25, 1.0, 1.0]),
    ]
    rows += [
        (None, [1.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
    ]
    quantized_df = quantize_embeddings(
        with_conflicting_columns(
            create_small_df(spark, rows, "vec_id long, embedding array<float>")
        )
    )
    expected = {1: [32, -1], 2: [64], 3: [], 4: [16, 64, 64]}
    assert dict(values(quantized_df)) == expected
    assert values(
        top_inner_products(quantized_df, with_conflicting_columns(quantized_df))
    ) == brute_force_top_k(expected, expected, 20)


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = vectors(spark, {1: [1]})
    empty_df = vectors(spark, {})
    for queries_df, items_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ):
        assert top_inner_products(queries_df, items_df).isEmpty()


def test_embedding_neighbours_match_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings")
    items = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    queries = {vec_id: vector for vec_id, vector in items.items() if vec_id % 20 == 0}
    assert values(nearest_vectors(spark, data_dir)) == brute_force_top_k(
        queries, items, 20
    )
