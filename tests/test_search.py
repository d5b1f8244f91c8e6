"""Tests for single and batch search, candidate selection strategies, top hits, responses and the search index."""

import json
import time
from functools import cache

import pytest
from pyspark.sql import functions as F
from cardloom.operators import hits, joins, matching, postings
from cardloom.plans.search.index import (
    SearchIndex,
    build_search_index,
    search_with_index,
)
from cardloom.plans.search.saved import (
    refused_searches,
    search_all_matches,
    search_batch,
    search_envelopes,
    search_literal,
    search_many,
)
from cardloom.plans.search.single import search
from cardloom.plans.search.trends import search_hits_by_day
from cardloom.plans.traffic.as_of import search_as_of
from cardloom.plans.traffic.replay import card_exposure, search_as_you_type
from cardloom.schemas import CARD_FIELDS, JSON_NAMES
from cardloom.sources.tables import read_table
from cardloom.statements import load_statement
from cardloom.streaming.requests import stream_search_answers
from tests import awkward
from tests.support import (
    DAY_1,
    DAY_2,
    assert_same_rows,
    card,
    run_duckdb_query,
    make_request,
    table,
    values,
    write_tables,
)

REJECTED_TEXTS = [None, "(", "+1/+1", "{2}"]


@cache
def stated(query, data_dir):
    return run_duckdb_query(data_dir, load_statement(query))


@pytest.fixture
def documents(spark, awkward_dir):
    return read_table(spark, awkward_dir, "served_cards")


def test_search_is_case_insensitive(documents):
    assert values(search(documents, "ÆTHER|BAZ"), "hit_no", "doc_id") == [
        (1, -5),
        (2, 3),
    ]
    assert values(search(documents, "æther|baz"), "hit_no", "doc_id") == [
        (1, -5),
        (2, 3),
    ]


def test_empty_search_skips_documents_without_searchable_fields(documents):
    assert values(search(documents, "", limit=3), "doc_id") == [-5, 2, 3]


def test_matches_do_not_span_fields(documents):
    cross_field_patterns = [
        "^emb.?er$",
        "embaer",
        "emb[a-z]er",
        "emb[^x]er",
        r"emb\Der",
        "^emb(?=.er)",
    ]
    assert values(search(documents, "|".join(cross_field_patterns))) == []


def test_anchors_match_at_field_boundaries(documents):
    assert values(search(documents, "^er$|^$"), "doc_id") == [-5, 2, 5]


def test_literal_search_escapes_regex_metacharacters(documents):
    assert values(search(documents, "+1/+1 (promo", literal=True), "doc_id") == [3]


@pytest.mark.parametrize(
    "query",
    [search_all_matches, search_literal, search_hits_by_day, search_as_you_type],
)
@pytest.mark.parametrize("outgrown", ["MAX_INLINE_PATTERNS", "MAX_BROADCAST_TEXTS"])
def test_all_candidate_strategies_return_same_rows(
    spark, awkward_dir, monkeypatch, outgrown, query
):
    monkeypatch.setattr(matching, outgrown, 0)
    monkeypatch.setattr(hits, "MAX_BROADCAST_TERMS", 0)
    assert_same_rows(query(spark, awkward_dir), stated(query, awkward_dir))


def test_long_texts_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_BROADCAST_BYTES", 100)
    searches = matching.prepare_searches(
        table(spark, "search_terms", [{"search_text": "x" * 101}])
    )
    assert isinstance(searches, matching.JoinedSearches)


@pytest.mark.parametrize("query", [search_as_you_type, card_exposure, search_as_of])
def test_scanning_by_sampled_id_ranges_returns_all_hits(
    spark, data_dir, monkeypatch, query
):
    for name, value in {
        "FIRST_STRETCH_MATCHES": 1,
        "SHORTEST_STRETCH": 30,
        "STRETCH_GROWTH": 8,
    }.items():
        monkeypatch.setattr(hits, name, value)
    assert_same_rows(query(spark, data_dir), stated(query, data_dir))


def test_first_id_range_stays_small_with_non_contiguous_ids(spark):
    ids = spark.range(2_000_000, numPartitions=2).select(
        F.monotonically_increasing_id().alias("doc_id")
    )
    first_boundary, *_ = hits._sample_range_boundaries(ids, n_patterns=1000)
    assert hits.SHORTEST_STRETCH / 10 < first_boundary < hits.SHORTEST_STRETCH * 10


def test_rejected_terms_are_reported_alongside_results(
    spark, awkward_dir, documents, folder, caplog
):
    results = search_many(
        read_table(spark, awkward_dir, "search_terms"), documents, folder / "refused"
    )
    report = values(spark.read.json((folder / "refused").path), "search_text", "reason")
    assert report == [
        (text, "malformed" if text else "missing") for text in REJECTED_TEXTS
    ]
    assert "4 saved searches were refused" in caplog.text
    assert not results.isEmpty()


def test_rejected_searches_include_reason(spark, awkward_dir):
    assert values(refused_searches(spark, awkward_dir)) == [
        (None, 1, 2, "no search text"),
        ("(", 1, 1, "unclosed group"),
        ("+1/+1", 1, 1, "nothing to repeat"),
        ("{2}", 1, 1, "nothing to repeat"),
    ]


def test_responses_contain_top_hits_in_order(spark, awkward_dir):
    expected = {
        term["term_id"]: []
        for term in awkward.SEARCH_TERMS
        if term["search_text"] not in REJECTED_TEXTS
    }
    for hit in stated(search_batch, awkward_dir).sort_by("hit_no").to_pylist():
        expected[hit["term_id"]].append({field: hit[field] for field in CARD_FIELDS})

    responses = search_envelopes(spark, awkward_dir).toArrow().to_pylist()
    assert {
        response["term_id"]: response["cards"] for response in responses
    } == expected
    for response in responses:
        json_cards = [
            {JSON_NAMES.get(k, k): v for k, v in card.items() if v is not None}
            for card in response["cards"]
        ]
        assert json.loads(response["body"]) == {"cards": json_cards}
        assert response["n_cards"] == len(json_cards)


def test_index_is_independent_of_batch_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(postings, "_BYTES_AT_ONCE", 1)
    assert_same_rows(
        build_search_index(spark, awkward_dir), stated(build_search_index, awkward_dir)
    )


def test_index_search_handles_terms_exceeding_pushdown_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 2)
    assert_same_rows(
        search_with_index(spark, awkward_dir), stated(search_with_index, awkward_dir)
    )


def test_rebuild_overwrites_entire_index(spark, documents, lake):
    index = SearchIndex(lake)
    for cards in (
        documents,
        table(spark, "served_cards", [{"name": "ABAB", "text": "aba", "artist": "xy"}]),
    ):
        lake.collection.publish(cards, DAY_1)
        index.rebuild()
    assert values(index.read(), "gram", "doc_ids") == [("aba", [1]), ("bab", [1])]


def test_stale_index_warns_and_still_finds_all_matches(spark, lake, caplog):
    index = SearchIndex(lake)
    terms = table(spark, "search_terms", [{"term_id": 7, "search_text": "ember"}])
    lake.collection.publish(table(spark, "final_cards", [card("ember")]), DAY_1)
    index.rebuild()
    assert values(index.find(terms)) == [(7, 1)] and "out of date" not in caplog.text
    lake.collection.publish(
        table(spark, "final_cards", [card("thorn"), card("ember")]).coalesce(1), DAY_2
    )
    assert values(index.find(terms)) == [(7, 2)] and "out of date" in caplog.text


def test_search_avoids_catastrophic_backtracking(spark, tmp_path):
    patterns = [r"e.*e.*e.*\d{9}", r"^(e+)+\d{9}$", r"e\w*e\w*e\w*\d{9}"]
    card_texts = [
        "e" * 10_000,
        "123456789" + "e" * 10_000,
        "e" * 10_000 + "123456789",
        "e" * 10_000 + "\n123456789",
    ]
    tables = {
        "served_cards": [
            {"doc_id": n, "text": text} for n, text in enumerate(card_texts)
        ],
        "search_requests": [
            make_request(n, 0, pattern) for n, pattern in enumerate(patterns)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    start_time = time.monotonic()
    for query in (search_as_you_type, stream_search_answers):
        assert values(query(spark, data_dir), "doc_ids") == [[2]] * 3
    assert values(
        search(read_table(spark, data_dir, "served_cards"), patterns[0]), "doc_id"
    ) == [2]
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(
    "text, expected",
    [
        (r"e.*e.*e.*(?=\d{9})", [2]),
        (r"(?=.*e.*e.*e.*\d{9})e", [2]),
        (r"(?<!x)(e+)+\d{9}", [2]),
        (r"(e).*\1.*\1.*\d{9}", [2]),
        (r"e.*e.*e.*\d{9}(?!$)", []),
        (r"e.*e.*e.*\d{1001}|^1", [1]),
    ],
)
def test_lookarounds_and_backreferences_avoid_catastrophic_backtracking(
    spark, text, expected
):
    card_texts = [
        "e" * 10_000,
        "123456789" + "e" * 10_000,
        "e" * 10_000 + "123456789",
        "e" * 10_000 + "\n123456789",
    ]
    documents = table(
        spark,
        "served_cards",
        ({"doc_id": n, "text": value} for n, value in enumerate(card_texts)),
    )
    start_time = time.monotonic()
    assert values(search(documents, text), "doc_id") == expected
    assert time.monotonic() - start_time < 60
