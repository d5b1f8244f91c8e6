"""Tests for aggregations on small inputs, with expected results computed by hand independently of the reference SQL."""

from cardloom.plans.catalogue.costs import color_cost_summary
from cardloom.plans.catalogue.summaries import artists, printings_by_name
from cardloom.plans.ingest.fields import detect_field_drift
from cardloom.plans.ingest.progress import find_missing_ranges
from cardloom.plans.publishing.impact import diff_search_results
from cardloom.plans.search.saved import compute_facets, rank_card_names
from cardloom.plans.traffic.as_of import get_results_as_of
from cardloom.plans.traffic.replay import compute_document_exposure
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    card,
    make_request,
    make_response,
    table,
    values,
    write_tables,
)


def terms(spark, *texts):
    return table(
        spark,
        "search_terms",
        ({"term_id": n, "search_text": text} for n, text in enumerate(texts, 1)),
    )


def served(spark, *documents):
    return table(
        spark,
        "served_cards",
        ({"doc_id": n, **fields} for n, fields in enumerate(documents, 1)),
    )


def test_search_diff_counts_retained_added_and_removed_cards(spark):
    before = served(
        spark,
        card("ash"),
        card("ash"),
        card("elm", text="ash"),
        {"name": "ashen"},
        card("ash tree"),
    )
    after = [
        card("ash"),
        card("elm"),
        card("ashen", multiverseid=""),
        card("ash", multiverseid="2"),
    ]
    changes = diff_search_results(
        terms(spark, "ash", "(", "oak"), before, table(spark, "final_cards", after)
    )
    assert values(changes) == [(1, 2, 1, 2), (2, 0, 0, 0), (3, 0, 0, 0)]


def test_names_are_ranked_by_best_matching_field_then_id(spark):
    documents = [
        {"name": "elm", "artist": "Ash"},
        {"text": "ash"},
        {"name": "elm", "text": "ash"},
        {"name": "Ash"},
    ]
    documents += [{"name": "", "artist": "ash"}, {"name": "elm"}]
    ranked = rank_card_names(terms(spark, "ash"), served(spark, *documents))
    assert values(ranked) == [
        (1, 1, "Ash", 4, 1, 1),
        (1, 2, "", 2, 2, 2),
        (1, 3, "elm", 3, 2, 2),
    ]


def test_facets_count_documents_and_break_ties_by_code_point(spark):
    documents = served(
        spark,
        card("ash", artist="Bo", subtypes="f, f, e, , d"),
        card("ash", artist="Bo", subtypes="f, c, b, Z"),
        card("ash", artist="bo"),
        {"name": "ash"},
        card("elm", artist="Al", subtypes="a"),
    )
    expected_subtypes = [
        ("subtype", rank, value, 1 + (value == "f"))
        for rank, value in enumerate("fZbcd", 1)
    ]
    result = compute_facets(terms(spark, "ash"), documents).drop("term_id")
    assert values(result) == [
        ("artist", 1, "Bo", 2),
        ("artist", 2, "bo", 1),
        *expected_subtypes,
    ]


def test_card_beyond_result_limit_is_matched_but_not_shown(spark):
    documents = served(spark, *[card("ash")] * 20, card("ash elm"), card("oak"))
    requests = [
        make_request(n, n, text)
        for n, text in ((1, "ash"), (1, "ash"), (2, "ASH"), (3, "e.m"), (4, "("))
    ]
    result = compute_document_exposure(
        table(spark, "search_requests", requests), documents
    )
    assert values(result) == [
        *((n, 2, 2) for n in range(1, 21)),
        (21, 3, 1),
        (22, 0, 0),
    ]


def test_artists_are_grouped_by_normalized_name(spark):
    rows = [
        card("a", DAY_1, artist="Ösk  Vel "),
        card("", DAY_2, artist="ösk vel", multiverseid="2"),
    ]
    rows += [
        card("b", DAY_3, artist="ösk vel", multiverseid=""),
        card("a", artist="bo"),
        card("a", artist="Bo"),
    ]
    result = artists(table(spark, "final_cards", [*rows, card("a", artist=" ")]))
    assert values(result) == [
        ("bo", "Bo", 2, 1, 1, DAY_1, DAY_1),
        ("ösk vel", "ösk vel", 2, 2, 2, DAY_1, DAY_3),
    ]


def test_latest_printing_has_highest_numeric_multiverseid(spark, tmp_path):
    printings = [
        ("9", "nine", "Al"),
        ("10", "ten", "Al"),
        *[("010", "padded", "")] * 2,
        ("99x", "", "Bo"),
    ]
    rows = [
        card("ash", DAY_2, multiverseid=card_id, text=text, artist=artist)
        for card_id, text, artist in printings
    ]
    rows += [
        card("ash", DAY_1, multiverseid="77"),
        card("elm", DAY_2, multiverseid=""),
        card("", DAY_2),
    ]
    result = printings_by_name(spark, write_tables(tmp_path, {"final_cards": rows}))
    assert values(result) == [
        ("ash", 4, 2, 3, "010", "padded"),
        ("elm", 1, 0, 0, None, None),
    ]


def test_color_cost_summary_skips_null_cards_but_counts_cards_with_missing_fields(
    spark, tmp_path
):
    cards = [
        {"colors": ["b", "a", None, "b"], "cmc": cost}
        for cost in (1.0, 2.0, 4.0, 9.0, float("nan"))
    ]
    pages = [
        {
            "run_date": DAY_1,
            "cards": [*cards, None, {"name": "bare"}, {"colors": ["c"], "cmc": 14.0}],
        }
    ]
    assert values(
        color_cost_summary(spark, write_tables(tmp_path, {"raw_pages": pages})).drop(
            "run_date"
        )
    ) == [
        (False, "", 1, 0, None, None),
        (False, "a, b", 5, 4, 4.0, 3.0),
        (False, "c", 1, 1, 14.0, 14.0),
        (True, "", 7, 5, 6.0, 4.0),
    ]


def test_field_drift_reports_added_removed_and_retyped_fields(spark):
    payloads = {
        DAY_1: '{"cards":[{"same":1,"gone":true,"mixed":1,"nulled":[]}]}',
        DAY_3: '{"cards":[{"same":2.5,"mixed":"1","nulled":null,"New":{}},{"mixed":3}]}',
    }
    responses = [
        make_response(n, 1, run_date=day, payload=body)
        for n, (day, body) in enumerate(payloads.items())
    ]
    assert values(detect_field_drift(table(spark, "api_responses", responses))) == [
        (DAY_3, "New", "added", None, "object"),
        (DAY_3, "gone", "removed", "boolean", None),
        (DAY_3, "mixed", "retyped", "number", "number,string"),
        (DAY_3, "nulled", "removed", "array", None),
    ]


def test_missing_pages_are_grouped_into_contiguous_ranges(spark):
    responses = [
        make_response(1, 1, count_header="10", total_header="71"),
        make_response(2, 3),
        make_response(3, 3, payload="busy"),
    ]
    responses += [
        make_response(4, 5),
        make_response(5, 2, feed_id=2),
        make_response(6, 1, feed_id=3),
    ]
    result = find_missing_ranges(table(spark, "api_responses", responses))
    assert values(result.drop("run_date")) == [(1, 2, 4), (1, 6, 8), (2, 1, 1)]


def test_as_of_search_uses_latest_export_at_request_time(spark):
    export_time = (6 * 60 + 56) * 60
    cards = [
        card("ash", DAY_1, multiverseid="9"),
        card("ash", DAY_1, multiverseid="10"),
        card("Ash", DAY_3),
    ]
    cards += [card("ash", DAY_3, multiverseid="2")] * 25
    searches = [
        (export_time - 1e-6, "ash"),
        (export_time, "ash"),
        (2 * 86_400, "elm"),
        (4 * 86_400, "a.h"),
        (4 * 86_400, "("),
    ]
    requests = table(
        spark,
        "search_requests",
        [make_request(n, *args) for n, args in enumerate(searches)] * 2,
    )
    assert values(get_results_as_of(requests, table(spark, "final_cards", cards))) == [
        (0, None, 0, []),
        (1, DAY_1, 2, ["10", "9"]),
        (2, DAY_1, 0, []),
        (3, DAY_3, 26, ["1"] + ["2"] * 19),
        (4, DAY_3, None, None),
    ]
