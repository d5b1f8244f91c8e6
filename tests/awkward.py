"""Small edge-case input tables. The malformed payloads and texts are intentional."""

import json
from datetime import date

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    body,
    card,
    next_link,
    page_url,
    make_request,
    make_response,
)

EDGE_CASE_TEXT = 'tab\t "quote" back\\slash\r\nnul\x00 \N{LINE SEPARATOR} é e\N{COMBINING ACUTE ACCENT} Жар 霧 🔥 }'
LONG_TEXT = "mist and thorn, " * 800 + "the last ember"

_MISTYPED_CARDS = [
    {
        "name": "Typed",
        "multiverseid": 5,
        "cmc": 2,
        "subtypes": ["P", None, "P", ""],
        "imageUrl": "u",
        "colors": [],
    },
    {
        "name": "Mistyped",
        "cmc": "7",
        "subtypes": "Elf",
        "colors": {"a": 1},
        "text": EDGE_CASE_TEXT,
        "flavor": True,
    },
    {
        "Artist": "stray",
        "artist": None,
        "imageurl": "stray",
        "rulings": [{"date": "x"}],
        "never": None,
    },
    {"name": "Nested", "text": {"en": "x", "fr": [1, 2]}, "flavor": ["a", "b"]},
    None,
    7,
    '{"name": "only a string"}',
    [{"name": "only a list"}],
    {},
]
_MULTILINE_BODY = json.dumps({"cards": _MISTYPED_CARDS}, indent=1)

API_RESPONSES = [
    # A linear pagination chain with a retried page and an error page.
    make_response(
        1, 1, to=2, count_header="9", total_header=" 16 ", payload=_MULTILINE_BODY
    ),
    make_response(2, 2, to=None, status=None, payload=None),
    make_response(3, 2, to=3, count_header="0001", total_header="16"),
    make_response(
        4,
        3,
        to=4,
        status=500,
        count_header="x",
        total_header="0",
        payload='{"status":500,"error":"busy"}',
    ),
    make_response(
        5,
        4,
        link=f'<{page_url(3)}>;rel=prev,<{page_url(1)}>; rel="first", <a>; rel="nextish", <b>; rel=first',
    ),
    # A pagination cycle, a skipped page, a gap, and a crawl with no first page.
    make_response(6, 1, to=2, feed_id=2, count_header="1", total_header="2"),
    make_response(7, 2, to=1, feed_id=2, count_header="1", total_header="2"),
    make_response(8, 1, to=4, feed_id=3, count_header="1", total_header="999999999999"),
    make_response(9, 2, to=2, feed_id=3, payload="<html>"),
    make_response(10, 3, to=4, feed_id=3, payload='{"cards":[{"name":"cut'),
    make_response(11, 4, to=2, feed_id=3, payload='{"cards":[]} trailing'),
    make_response(
        12,
        1,
        to=2,
        feed_id=4,
        count_header="1234567890123",
        total_header="-3",
        payload="[]",
    ),
    make_response(
        13, 5000, feed_id=4, count_header="3\n", payload='{"cards":null,"error":5}'
    ),
    make_response(14, 2, to=3, feed_id=5, payload=""),
    make_response(15, 3, feed_id=5, payload=' {"cards":[]}\n'),
    # Day 2: two pages with the same URL, and schema drift (added fields, removed fields and type changes).
    make_response(
        16,
        1,
        to=2,
        run_date=DAY_2,
        payload='{"cards":[{"name":"A","cmc":"1","set":"S"}]}',
    ),
    make_response(17, 2, run_date=DAY_2, payload='{"Cards":[{"name":"B"}]}'),
    make_response(18, 3, to=4, run_date=DAY_2, url=page_url(2)),
    make_response(19, 4, run_date=DAY_2, payload="{'cards':[]}"),
    # Day 3: the first request fails and the retry succeeds.
    make_response(20, 1, run_date=DAY_3, status=503, payload="null"),
    make_response(
        21,
        1,
        run_date=DAY_3,
        link=next_link(2).replace('"', ""),
        payload=body("Twin", "Twin"),
    ),
    make_response(
        22,
        2,
        run_date=DAY_3,
        payload=json.dumps({"cards": _MISTYPED_CARDS[:1] + _MISTYPED_CARDS[2:5]}),
    ),
]

_RAW_CARD = {
    "name": "Ember Warden",
    "text": "Deal 3 harm.",
    "multiverseid": "1",
    "cmc": 3.0,
    "subtypes": ["Elf"],
}
_RAW_LISTS = [
    (
        DAY_1,
        1,
        [
            _RAW_CARD,
            None,
            {},
            {
                "name": "",
                "subtypes": ["", "x"],
                "colors": ["b", None, "a", "b"],
                "cmc": 0.5,
            },
        ],
    ),
    (DAY_1, 1, [_RAW_CARD]),
    (
        DAY_1,
        2,
        [
            _RAW_CARD,
            {"multiverseid": "2", "cmc": float("nan")},
            {"cmc": float("-inf"), "colors": [""]},
        ],
    ),
    (
        DAY_1,
        3,
        [
            {
                "name": "",
                "multiverseid": "2",
                "cmc": 1e6,
                "subtypes": [None],
                "coloridentity": [],
            }
        ],
    ),
    (DAY_2, 1, None),
    (DAY_2, 2, []),
    (
        DAY_3,
        1,
        [_RAW_CARD] * 22
        + [
            None,
            {"name": "Æther", "text": EDGE_CASE_TEXT, "subtypes": ["P", None, "P"]},
        ],
    ),
    (DAY_3, 2, [{"name": "Long", "text": LONG_TEXT, "artist": "Ösk", "colors": ["a"]}]),
    (date(2024, 2, 24), 1, [None]),
    (date(2024, 2, 25), 1, [_RAW_CARD]),
]
RAW_PAGES = [
    {
        "raw_id": raw_id,
        "run_date": day,
        "feed_id": 1,
        "page_no": page_no,
        "cards": cards,
    }
    for raw_id, (day, page_no, cards) in enumerate(_RAW_LISTS)
]

FINAL_CARDS = [
    # One card that changes and then reverts, and one that is missing for a day.
    card(
        "Ember Warden",
        DAY_1,
        text="old",
        artist="Ösk  Vel ",
        subtypes="Elf, Elf, , Druid,Bard",
    ),
    card("Ember Warden", DAY_2, text="new", artist="ösk vel"),
    card("Ember Warden", DAY_2, text="newer", artist="ösk vel"),
    *[
        card(
            "Ember Warden",
            DAY_3,
            text="old",
            artist="Ösk  Vel ",
            subtypes="Elf, Elf, , Druid,Bard",
        )
    ]
    * 2,
    *(
        card("Thorn", day, multiverseid="007", imageurl="i?a=1&multiverseid=007")
        for day in (DAY_1, DAY_3)
    ),
    # Names linked by shared ids, rows with no id, and blank rows.
    card(
        "Thorn",
        DAY_3,
        multiverseid="7",
        text=EDGE_CASE_TEXT,
        imageurl="i?multiverseid=8&multiverseid=7",
    ),
    card("thorn", DAY_3, multiverseid="7", artist=" ", imageurl="i?xmultiverseid=7"),
    card("thorn", DAY_1, multiverseid="9a", imageurl="i?multiverseid="),
    card("🔥", DAY_3, multiverseid="9a", text=LONG_TEXT),
    card("Ａ", DAY_3, multiverseid="9a"),
    card("Huge", DAY_3, multiverseid="9" * 19),
    *(
        card("Token", DAY_3, multiverseid="", text=text, imageurl="i?multiverseid=")
        for text in ("a", "a", "b")
    ),
    *[card("", DAY_1, multiverseid="")] * 30,
    card("Ancient", date(2023, 12, 31)),
]

SERVED_CARDS = [
    {"doc_id": -5, "name": "Æther Vial", "text": ""},
    {"doc_id": 0},
    {"doc_id": 1, "flavor": "ember", "subtypes": "ember"},
    {**card("", multiverseid=""), "doc_id": 2},
    {
        "doc_id": 3,
        "name": "foo\nBar baz",
        "text": "+1/+1 (Promo) 100%",
        "artist": "a_e",
    },
    {"doc_id": 4, "text": LONG_TEXT, "artist": "Ösk", "subtypes": "Elf, Elf, , Bard"},
    {"doc_id": 5, "name": "emb", "text": "er", "artist": EDGE_CASE_TEXT},
    {**FINAL_CARDS[1], "doc_id": 6},
    *({**FINAL_CARDS[0], "doc_id": 10**12 - i} for i in range(23)),
]

_SEARCH_TEXTS = [
    None,
    "",
    " ",
    "ember",
    "EMBER",
    "ember",
    "æ",
    "é",
    "🔥",
    "^bar",
    "baz$",
    "foo.bar",
    "?thorn",
    "x|",
    "a_e",
]
_SEARCH_TEXTS += [
    "(",
    "+1/+1",
    "{2}",
    "(promo)",
    r"\+\d/",
    "mist.*ember$",
    "(mist and thorn, )+the",
    "100%",
    "\\\\",
    "zzz",
]
SEARCH_TERMS = [
    {"term_id": term_id, "search_text": text}
    for term_id, text in enumerate(_SEARCH_TEXTS)
]

_MIDNIGHT = 12 * 3600
SEARCH_REQUESTS = [
    # Gaps at and just above the 2-second and 30-minute thresholds, a timestamp tie, and a duplicate delivery.
    make_request(1, 0, "", latency_ms=9000),
    make_request(3, 2, "em", latency_ms=7000),
    *[make_request(2, 2, "e", latency_ms=None)] * 2,
    make_request(4, 4.000001, "embar", latency_ms=-1),
    make_request(5, 5, "WARDIN"),
    make_request(6, 1805, None, latency_ms=2**31 - 1),
    make_request(7, 3605.000001, "", latency_ms=0),
    # A typing sequence that spans midnight, and requests with a null visitor id.
    *(
        make_request(10 + n, _MIDNIGHT - 2 + n, "thornn"[: n + 2], visitor_id=2)
        for n in range(5)
    ),
    *(
        make_request(20 + n, 10 * n, text, visitor_id=None if n % 4 == 3 else 3)
        for n, text in enumerate(_SEARCH_TEXTS)
    ),
    make_request(90, 0, "arden", visitor_id=None),
]

TABLES = {
    "api_responses": API_RESPONSES,
    "raw_pages": RAW_PAGES,
    "final_cards": FINAL_CARDS,
    "served_cards": SERVED_CARDS,
    "search_requests": SEARCH_REQUESTS,
    "search_terms": SEARCH_TERMS,
}
