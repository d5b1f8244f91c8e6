"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardloom.plans.catalogue.sketches import DaySketches, approx_distinct_by_day
from cardloom.plans.search.trends import approx_hit_shares, search_hits_by_day
from cardloom.plans.traffic.texts import (
    approx_latency_quantiles,
    approx_top_searches,
    find_frequent_texts,
)
from cardloom.statements import load_statement
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    card,
    read_distinct_requests,
    run_duckdb_query,
    table,
    read_table_rows,
    values,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, tables):
    groups = defaultdict(list, all=[])
    for row in read_table_rows(tables, "final_cards"):
        groups["all"].append(row)
        groups[str(row["run_date"])].append(row)

    actual = values(approx_distinct_by_day(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (label, len(rows)) for label, rows in groups.items()
    )
    for label, _, *estimates in actual:
        exact = [
            len({row[field] for row in groups[label]} - {""})
            for field in ("name", "artist", "multiverseid")
        ]
        assert estimates == [
            pytest.approx(n, rel=0.05, abs=2) if n else 0 for n in exact
        ]


def test_date_range_is_estimated_from_stored_sketches(spark, folder):
    cards = [card("a", DAY_1), card("b", DAY_2), card("wrong", DAY_3)]
    DaySketches(folder).summarize(table(spark, "final_cards", cards))
    DaySketches(folder).summarize(
        table(spark, "final_cards", [card("b", DAY_3), card("c", DAY_3)])
    )
    assert values(
        DaySketches(folder).over(DAY_2, DAY_3), "n_rows", "est_names", "est_artists"
    ) == [(3, 2, 0)]


def test_latency_quantiles_are_within_rank_tolerance(spark, tables):
    groups = defaultdict(list)
    for row in read_distinct_requests(tables, "search_text"):
        if row["latency_ms"] is not None:
            groups[min(len(row["search_text"]), 10)].append(row["latency_ms"])

    actual = values(approx_latency_quantiles(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (length, len(group)) for length, group in groups.items()
    )
    for length, n, *quantiles in actual:
        latencies = sorted(groups[length])
        tolerance = 0.002 * n + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in latencies
            assert (
                bisect_left(latencies, value) + 1 - tolerance
                <= probability * n
                <= bisect_right(latencies, value) + tolerance
            )


def test_top_searches_include_all_frequent_texts(spark, tables):
    counts = Counter(
        row["search_text"] for row in read_distinct_requests(tables, "search_text")
    )
    total = counts.total()
    actual = values(approx_top_searches(spark, tables))
    assert {row[0] for row in actual} >= {
        text for text, n in counts.items() if n >= 0.005 * total
    }
    for text, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            counts[text] >= 0.004 * total
            and abs(estimate - counts[text]) <= 0.001 * total
        )


def test_finds_frequent_texts_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    text = (
        F.when(bucket < 5, "enough")
        .when(bucket < 8, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    requests = spark.range(300_000).select(
        F.col("id").alias("request_id"), text.alias("search_text")
    )
    assert values(find_frequent_texts(requests)) == [
        ("enough", pytest.approx(1500, abs=300), 300_000)
    ]


def test_hit_shares_are_within_two_percentage_points(spark, tables):
    n_rows = len(read_table_rows(tables, "final_cards"))
    hits = Counter()
    for row in run_duckdb_query(tables, load_statement(search_hits_by_day)).to_pylist():
        hits[row["term_id"]] += row["n_hits"]

    def expected_share(n_hits: int):
        return pytest.approx(n_hits / n_rows, abs=0.02 if 0 < n_hits < n_rows else 0)

    assert values(approx_hit_shares(spark, tables)) == [
        (term, n_rows, expected_share(n)) for term, n in sorted(hits.items())
    ]
