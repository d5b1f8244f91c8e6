"""Tests for header, payload, date and text column expressions. Malformed payloads are intentional."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cardloom.functions.dates import date_parts, time_bucket_start
from cardloom.functions.headers import (
    header_number,
    extract_link_target,
    page_count,
    percent,
)
from cardloom.functions.payloads import card_count, error_message, parse_typed_cards
from cardloom.functions.text import fingerprint, char_ngrams, list_entries, words
from cardloom.operators.joins import create_small_df
from cardloom.plans.ingest.fields import infer_field_types
from cardloom.plans.ingest.quarantine import validate_responses
from cardloom.schemas import SOURCE_CARD
from tests.support import make_response, settings, table, values


def evaluate_cases(spark, column_fn, cases, dtype="string") -> dict:
    """Apply a column function to each input in `cases` and return a mapping of input to result."""
    df = create_small_df(spark, zip(cases), f"value {dtype}").select(
        column_fn(F.col("value")).alias("result")
    )
    return dict(zip(cases, df.toArrow()["result"].to_pylist()))


def test_extract_link_target_returns_first_exact_rel_match(spark):
    cases = {
        '<a>; rel="last", <b,c>; rel="next"': "b,c",
        "<a>;rel=next,<b>; rel=next": "a",
        '<>; rel="next"': "",
        '<a>; rel="nextish", <b>; rel="NEXT"': None,
        'a; rel="next"': None,
        None: None,
    }
    assert (
        evaluate_cases(spark, lambda link: extract_link_target(link, "next"), cases)
        == cases
    )


def test_header_number_accepts_only_digits_with_optional_space_padding(spark):
    invalid = ["9" * 13, "-1", "+1", "1.0", "1\n", "\t1", "٣", "", None]
    cases = {" 007 ": 7, "9" * 12: 10**12 - 1, **dict.fromkeys(invalid)}
    assert evaluate_cases(spark, header_number, cases) == cases


def test_percent_rounds_the_exact_quotient_half_up(spark):
    cases = {
        (249, 400): 62.3,
        (23, 80): 28.8,
        (1, 3): 33.3,
        (3, 2): 150.0,
        (10**18, 10**12): 1e8,
        (1, 0): None,
    }
    assert (
        evaluate_cases(
            spark, lambda pair: percent(pair[0], pair[1]), cases, "array<bigint>"
        )
        == cases
    )


def test_page_count_rounds_up(spark):
    cases = {
        (100, 250): 3,
        (100, 200): 2,
        (100, 1): 1,
        (0, 5): None,
        (5, 0): None,
        (None, 5): None,
    }
    assert (
        evaluate_cases(
            spark, lambda pair: page_count(pair[0], pair[1]), cases, "array<bigint>"
        )
        == cases
    )


def test_card_count_requires_single_json_object_with_cards_array(spark):
    valid = {
        '{"cards":[]}': 0,
        '\n{"cards": [null, 1, "x", [], {}]} ': 5,
        '{"_misfit":1,"cards":[{}]}': 1,
    }
    invalid = [
        '{"cards":[{},]}',
        '{"cards":[NaN]}',
        '{"cards":[01]}',
        '{"cards":["\n"]}',
        '{"cards":[]',
    ]
    invalid += ['{"cards":[]}{}', '{"cards":[]},{}', '{"cards":[]}]}']
    invalid += ['[{"cards":[]}]', '{"cards":{}}', '{"cards":""}', '{"cards":"[]"}']
    cases = {**valid, **dict.fromkeys(invalid)}
    assert evaluate_cases(spark, card_count, cases) == cases


def test_type_mismatch_does_not_affect_other_fields(spark):
    cards = [
        {"cmc": "NaN", "colors": [["x"]], "subtypes": {"a": [1]}, "name": "A"},
        {"cmc": [1], "multiverseid": 5},
    ]
    [parsed] = evaluate_cases(
        spark,
        lambda body: parse_typed_cards(body, SOURCE_CARD),
        [json.dumps({"cards": cards})],
    ).values()
    non_null_fields = [
        {name: value for name, value in card.items() if value is not None}
        for card in parsed
    ]
    assert non_null_fields == [
        {"colors": ['["x"]'], "name": "A"},
        {"multiverseid": "5"},
    ]


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    tokens = [
        "12345678.0",
        "1.50",
        "0.12345678901234567890123",
        "1e999",
        "-0",
        "-2E-3",
        "7",
        '[1.0,{"cmc":2.50}]',
    ]
    cases = {
        f'{{"cards":[7,{{"cmc":2.50,"name":\n{token},"text":"a \\" :1.50"}}]}}': token
        for token in tokens
    }
    parsed = evaluate_cases(
        spark, lambda body: parse_typed_cards(body, SOURCE_CARD)[1], cases
    )
    assert [card["name"] for card in parsed.values()] == tokens
    assert {(card["cmc"], card["text"]) for card in parsed.values()} == {
        (2.5, 'a " :1.50')
    }
    malformed = dict.fromkeys(
        ['{"cards":[{"name":01.5}]}', '{"cards":[{"name":1.5,2.5:1}]}']
    )
    assert (
        evaluate_cases(
            spark, lambda body: parse_typed_cards(body, SOURCE_CARD), malformed
        )
        == malformed
    )


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_string_element_is_not_parsed_as_card_regardless_of_duplicate_key_config(
    spark, allowed
):
    cases = {
        r'{"cards":[{"x":1,"x":2,"name":"real"},"{\"name\":\"ghost\"}"]}': [
            "real",
            None,
        ]
    }
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": allowed}):
        assert (
            evaluate_cases(
                spark, lambda body: parse_typed_cards(body, SOURCE_CARD)["name"], cases
            )
            == cases
        )
        infer_field_types(table(spark, "api_responses", [])).collect()
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == allowed


def test_error_message_is_a_top_level_string(spark):
    invalid = [
        '{"error":5}',
        '{"error":{"error":"x"}}',
        '{"error":"x"',
        '[{"error":"x"}]',
    ]
    cases = {
        '{"cards":[],"error":"x"}': "x",
        '{"error":""}': "",
        **dict.fromkeys(invalid),
    }
    assert evaluate_cases(spark, error_message, cases) == cases


def test_validate_responses_classifies_payloads(spark):
    cases = {
        "": "no_body",
        " ": "not_json",
        "1 2": "not_json",
        '"text"': "no_cards",
        '{"cards":[{"subtypes":""}]}': "damaged",
        '{"cards":[""]}': "damaged",
        '{"cards":[null,{"cmc":"x","subtypes":[1]}]}': "good",
    }
    responses = table(
        spark,
        "api_responses",
        (make_response(1, 1, payload=payload) for payload in cases),
    )
    assert dict(values(validate_responses(responses), "payload", "verdict")) == cases


def test_duplicate_json_key_is_counted_once(spark):
    responses = table(
        spark,
        "api_responses",
        [make_response(1, 1, payload='{"cards":[{"a":1,"a":"x"}]}')],
    )
    assert values(infer_field_types(responses)) == [("a", 1, 0, "string", "string")]


def test_date_parts_are_zero_padded(spark):
    cases = {"2024-12-30": ["2024", "12", "30"], "2021-04-03": ["2021", "04", "03"]}
    assert (
        evaluate_cases(
            spark, lambda day: F.array(*date_parts(day.cast("date")).values()), cases
        )
        == cases
    )


def test_time_buckets_align_to_utc_regardless_of_session_time_zone(spark):
    def hour_start(seconds):
        return F.unix_seconds(
            time_bucket_start(F.timestamp_seconds(seconds), timedelta(hours=1))
        )

    cases = {3599: 0, 3600: 3600, -1: -3600}
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert evaluate_cases(spark, hour_start, cases, "bigint") == cases


def test_char_ngrams_words_and_list_entries(spark):
    cases = {"a🔥\nb": ["a🔥\n", "🔥\nb"], "ab": [], None: []}
    assert evaluate_cases(spark, lambda text: char_ngrams(text, 3), cases) == cases
    cases = {"Ösk's 2nd 霧": ["Ösk", "s", "nd", "霧"]}
    assert evaluate_cases(spark, words, cases) == cases
    cases = {"b, a, , b,  a": ["b", "a", " a"], "": []}
    assert evaluate_cases(spark, list_entries, cases) == cases


def test_fingerprint_distinguishes_field_boundaries_and_null_from_empty(spark):
    pairs = [
        ("a,", "b"),
        ("a", ",b"),
        ("", None),
        (None, ""),
        ("", ""),
        (None, None),
        ("null", None),
    ]
    df = create_small_df(spark, pairs * 2, "a string, b string")
    assert df.select(fingerprint("a", "b")).distinct().count() == len(pairs)
