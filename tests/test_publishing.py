"""Tests for delta, upsert and size-checked publishing to the stored collection."""

import pytest

from cardloom.plans.publishing.delta import publish_changes
from cardloom.plans.publishing.guard import publish_days_with_size_check
from cardloom.plans.publishing.upsert import merge_cards
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    card,
    snapshot_files,
    table,
    values,
)


@pytest.fixture
def collection(spark, lake):
    names_by_id = {3: "twin", 5: "twin", 8: "twin", 2: "single", 9: "gone"}
    documents = table(
        spark,
        "served_cards",
        (card(name, doc_id=doc_id) for doc_id, name in names_by_id.items()),
    )
    documents.write.parquet((lake.root / "served").path)
    lake.collection.adopt(lake.root / "served")
    return lake.collection


def test_delta_publish_keeps_oldest_ids_and_does_not_reuse_deleted_ids(
    spark, collection
):
    names = ["new", "single", "single", "twin", "twin"]
    cards = table(
        spark, "final_cards", [card("earlier"), *(card(name, DAY_2) for name in names)]
    )
    assert publish_changes(collection, cards).size == 4

    names_by_id = dict(values(collection.read(), "doc_id", "name"))
    assert sorted(names_by_id.values()) == names
    assert [doc_id for doc_id in names_by_id if doc_id <= 9] == [2, 3, 5]
    files_before = snapshot_files(collection.root.path)
    assert publish_changes(collection, cards).size == 0
    assert snapshot_files(collection.root.path) == files_before


def test_merge_updates_all_duplicates_without_deleting(spark, collection):
    updates = table(
        spark,
        "final_cards",
        [card("twin", DAY_2, text="new"), *[card("added", DAY_2)] * 2],
    )
    merge_cards(collection, updates)
    merged = collection.read()
    assert values(merged, "name", "text") == [
        ("added", ""),
        ("gone", ""),
        ("single", ""),
        *[("twin", "new")] * 3,
    ]

    merge_cards(collection, updates)
    merge_cards(
        collection, table(spark, "final_cards", [card("twin", DAY_1, text="late")])
    )
    assert_same_rows(collection.read(), merged)


def test_day_failing_size_check_is_not_published_or_used_as_baseline(spark, collection):
    sizes = {DAY_1: 10, DAY_2: 8, DAY_3: 8}
    cards = table(
        spark,
        "final_cards",
        (card(str(day), day) for day, size in sizes.items() for _ in range(size)),
    )
    assert [
        decision.published
        for decision in publish_days_with_size_check(collection, cards)
    ] == [True, False, False]
    assert values(collection.read(), "name") == [str(DAY_1)] * 10

    [decision] = publish_days_with_size_check(
        collection, table(spark, "final_cards", [card("enough", DAY_3)] * 9)
    )
    assert decision.published and collection.published_day() == DAY_3
