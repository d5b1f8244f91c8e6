"""Tests that compare the distributed operators with plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from cardloom.operators.crawls import follow_links
from cardloom.operators.graph import connected_components
from cardloom.operators.joins import (
    lookup_join,
    repeated,
    prefilter_by_bitmap,
    create_small_df,
)
from cardloom.operators.nearest import find_substring_matches, find_similar_words
from cardloom.operators.ordered import (
    paginate,
    min_aggregate,
    with_group_position,
    aggregate_preceding_rows,
    over_later_rows,
    sum_aggregate,
)
from cardloom.operators.reshape import fill_null_strings, flatten_cards
from cardloom.operators.sessions import aggregate_activity_buckets, sessionize
from tests.support import (
    DAY_1,
    page_url,
    make_request,
    make_response,
    settings,
    table,
    values,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def shortest_distances(start, neighbours) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]


def test_flatten_cards_returns_flat_rows_without_nulls(spark):
    card_lists = [
        [
            {"name": "A", "subtypes": ["P", None, "P"]},
            None,
            {"name": "B", "subtypes": ["", "x"]},
        ],
        [],
        None,
    ]
    pages = table(
        spark,
        "raw_pages",
        ({"run_date": DAY_1, "cards": cards} for cards in card_lists),
    )
    blanks = ("",) * 5
    assert values(flatten_cards(pages, carry=[])) == [
        ("", "", *blanks),
        ("A", "P, P", *blanks),
        ("B", ", x", *blanks),
    ]


def test_fill_null_strings_only_affects_string_columns(spark):
    df = create_small_df(
        spark, [(None, None, None)], "text string, number int, list array<string>"
    )
    assert values(fill_null_strings(df)) == [("", None, None)]


def test_lookup_join_is_null_safe(spark):
    df = create_small_df(spark, zip([None, 1, 2]), "key int")
    actual = lookup_join(
        df,
        create_small_df(spark, [(None, "none"), (1, "one")], "key int, word string"),
        ["key"],
    )
    assert values(actual) == [(None, "none"), (1, "one"), (2, None)]


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).withColumn("key", F.xxhash64("id"))
    candidate_ids = values(prefilter_by_bitmap(df, df.filter("id < 5000"), "key"), "id")
    assert candidate_ids[:5000] == list(range(5000)) and len(candidate_ids) < 5050


def test_chunked_replication_produces_requested_row_counts(spark):
    df = create_small_df(spark, zip([7, 6, 1, 0, None]), "times bigint")
    assert Counter(values(repeated(df, F.col("times"), total=14, piece=3))) == {
        7: 7,
        6: 6,
        1: 1,
    }


def test_running_aggregates_span_blocks(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(3), position, rng.choice([None, *range(9)]))
        for position in range(120)
    ]
    df = create_small_df(spark, rows, "key int, place int, value int")
    block = F.floor(F.col("place") / 7)
    df = aggregate_preceding_rows(
        df, ["key"], block, ["place"], before=sum_aggregate(F.col("value"))
    )
    df = over_later_rows(
        df, ["key"], block, ["place"], after=min_aggregate(F.col("value"))
    )

    def values_for_key(key, window_rows):
        return [
            value
            for row_key, _, value in window_rows
            if row_key == key and value is not None
        ]

    expected = [
        (
            n,
            sum(values_for_key(key, rows[:n])),
            min(values_for_key(key, rows[n + 1 :]), default=None),
        )
        for key, n, _ in rows
    ]
    assert values(df, "place", "before", "after") == expected


def test_group_positions_are_consecutive_across_partitions_and_ties(spark):
    rows = [
        (key, 0 if n % 2 else n % 50)
        for key, size in enumerate([400, 1, 30])
        for n in range(size)
    ]
    expected = []
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        members = list(group)
        expected += [
            (key, value, position, len(members))
            for position, (_, value) in enumerate(members, 1)
        ]
    with settings(spark, NO_COALESCE_CONFIG):
        assert (
            values(
                with_group_position(
                    create_small_df(spark, rows, "key int, value int"),
                    ["key"],
                    ["value"],
                )
            )
            == expected
        )


@pytest.mark.parametrize("page_size", [2, 5, 40])
def test_paginate_preserves_null_keys_null_items_and_duplicates_across_blocks(
    spark, page_size
):
    groups = {
        None: [None] * 9 + [""] * 30 + ["a"] * 8,
        1: [None],
        2: ["b"] * 40,
        3: sorted("cdefg" * 9),
    }
    df = create_small_df(
        spark,
        [(key, value) for key, items in groups.items() for value in items],
        "key int, value string",
    )
    with settings(spark, {**NO_COALESCE_CONFIG, "spark.sql.shuffle.partitions": "16"}):
        actual = values(
            paginate(df.repartition(8), ["key"], ["value"], F.col("value"), page_size)
        )
    assert actual == [
        (key, page_no, len(items), items[start : start + page_size])
        for key, items in groups.items()
        for page_no, start in enumerate(range(0, len(items), page_size), 1)
    ]


def test_sessions_split_only_on_inactivity_gap_even_across_midnight(spark):
    rng, gap = random.Random(3), timedelta(minutes=30)
    requests, expected = [], []
    for visitor_id, intervals in enumerate([[0, 900, 1800, 1801, 9000], [1700, 1800]]):
        seconds, session_size = 0, 0
        for interval in [*rng.choices(intervals, k=150), 10**6]:
            requests.append(make_request(len(requests), seconds, visitor_id=visitor_id))
            seconds = seconds + interval
            session_size = session_size + 1
            if interval > gap.total_seconds():
                expected.append((len(requests) - 1, session_size))
                session_size = 0
    sessions = sessionize(
        aggregate_activity_buckets(table(spark, "search_requests", requests), gap), gap
    )
    assert values(sessions, "last.request_id", "n_requests") == expected


def test_follow_links_handles_jumps_cycles_and_duplicate_urls(spark):
    rng = random.Random(4)

    def pick_url_and_target(page_no: int) -> tuple[int, int | None]:
        return rng.choice([page_no] * 9 + [2]), rng.choice(
            [page_no + 1] * 20 + [None, *range(12)]
        )

    feeds = [
        {n: pick_url_and_target(n) for n in rng.sample(range(12), 11)}
        for _ in range(40)
    ]
    feeds.append(
        {
            n: (n, target)
            for n, target in pairwise([1, *rng.sample(range(2, 200), 198), None])
        }
    )
    feeds.append({n: (n, n + 1) for n in range(1, 3000)})

    responses, expected = [], []
    for feed_id, pages in enumerate(feeds):
        pages_by_url_id = defaultdict(list)
        for page_no, (url_id, target) in pages.items():
            pages_by_url_id[url_id].append(page_no)
            responses.append(
                make_response(
                    len(responses),
                    page_no,
                    target,
                    feed_id,
                    url=page_url(url_id, feed_id),
                )
            )
        hops = (
            shortest_distances(
                1, {n: pages_by_url_id[target] for n, (_, target) in pages.items()}
            )
            if 1 in pages
            else {}
        )
        expected += [(feed_id, page_no, hops.get(page_no)) for page_no in sorted(pages)]
    assert (
        values(
            follow_links(table(spark, "api_responses", responses)),
            "feed_id",
            "page_no",
            "hops",
        )
        == expected
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [*pairwise(range(300)), *((300, n) for n in range(301, 500))]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(150)]
    rng.shuffle(edges)
    neighbours = defaultdict(list)
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        labelled = values(
            connected_components(create_small_df(spark, edges, "left int, right int")),
            "component",
            "node",
        )
    components = [
        frozenset(node for _, node in group)
        for _, group in groupby(labelled, lambda row: row[0])
    ]
    assert Counter(components) == Counter(
        {frozenset(shortest_distances(node, neighbours)) for node in neighbours}
    )


def test_fuzzy_and_substring_matches_agree_with_brute_force(spark):
    rng = random.Random(6)

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", "a", "𝔷"])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    vocabulary = sorted(
        {"".join(rng.choices("abé𝔷", k=rng.randint(1, 18))) for _ in range(120)}
    )
    queries = sorted(
        {text for text in map(add_typos, vocabulary * 2) if len(text) >= 5}
    )
    input_dfs = create_small_df(spark, zip(queries), "typed string"), create_small_df(
        spark, zip(vocabulary), "word string"
    )

    expected = [
        (text, word, distance)
        for text in queries
        for word in vocabulary
        if (distance := edit_distance(text, word)) <= 2
    ]
    assert (
        values(find_similar_words(*input_dfs), "typed", "word", "distance") == expected
    )
    assert values(find_substring_matches(*input_dfs, shortest=5)) == [
        text for text in queries if text in " ".join(vocabulary)
    ]
