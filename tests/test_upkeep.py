"""Tests for card history, archiving, mirroring and retention."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cardloom.operators.reshape import explode_records
from cardloom.plans.catalogue.history import CardHistory, build_card_versions
from cardloom.plans.upkeep.archive import archive_days, read_archive
from cardloom.plans.upkeep.mirror import write_mirror
from cardloom.plans.upkeep.old_days import OldDays
from cardloom.plans.upkeep.retention import expire_days
from cardloom.storage.lake import Lake
from cardloom.storage.layers import DatePartitionedLayer
from cardloom.storage.workspace import Workspace
from tests import awkward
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


def test_incremental_history_merge_matches_full_rebuild(spark, folder):
    cards = table(spark, "final_cards", awkward.FINAL_CARDS)
    history = CardHistory(folder)
    days = sorted({row["run_date"] for row in awkward.FINAL_CARDS})
    for day in [*days, days[-1]]:
        history.merge_day(cards, day)
    assert_same_rows(history.read(), build_card_versions(cards, days))
    with pytest.raises(ValueError, match="already reaches"):
        history.merge_day(cards, days[0])


def test_rearchiving_overwrites_partition_even_if_source_is_empty(spark, lake):
    lake.final.write(
        table(spark, "final_cards", (card("old", day) for day in (DAY_1, DAY_2, DAY_3)))
    )
    archive_days(lake)
    lake.final.write(table(spark, "final_cards", [card("new")]), [DAY_1])
    lake.final.write(table(spark, "final_cards", []), [DAY_2])
    archive_days(lake, [DAY_1, DAY_2])
    assert values(read_archive(lake), "run_month", "run_day", "name") == [
        ("02", "28", "new"),
        ("03", "02", "old"),
    ]


def test_exploding_mirror_pages_returns_original_cards(spark, folder):
    cards = table(spark, "final_cards", awkward.FINAL_CARDS)
    pages = write_mirror(cards, DatePartitionedLayer(folder), page_size=11)
    assert_same_rows(explode_records(pages).select(cards.columns), cards)
    first_day_pages = pages.filter(F.col("run_date") == DAY_1)
    assert values(first_day_pages, "page_no", "n_cards", "next_page") == [
        (1, 11, 2),
        (2, 11, 3),
        (3, 11, None),
    ]


def test_retention_keeps_one_week_and_latest_partition_per_layer(spark):
    workspace = Workspace(spark, "lake")
    lake = Lake(spark, workspace.root.path)
    lake.raw.write(
        table(spark, "raw_pages", ({"run_date": date(2024, 1, day)} for day in (1, 2)))
    )
    lake.final.write(
        table(
            spark,
            "final_cards",
            (card("a", date(2024, 1, day)) for day in (13, 14, 20)),
        )
    )
    retained_files = {
        path: state
        for path, state in snapshot_files(lake.root.path).items()
        if path.parent.name not in ("01", "13")
    }

    with pytest.raises(ValueError, match="not made by this run"):
        expire_days(Workspace(spark, "other"), [lake.raw, lake.final])
    assert len(expire_days(workspace, [lake.raw, lake.final])) == 2
    assert [day.day for day in lake.raw.days() + lake.final.days()] == [2, 14, 20]
    assert snapshot_files(lake.root.path) == retained_files
    assert expire_days(workspace, [lake.raw, lake.final]) == []


def test_expired_partitions_are_archived_incrementally_and_restored_losslessly(
    spark, lake
):
    rows = [
        *[card("same", DAY_1)] * 3,
        card("Same", DAY_1),
        card("same", DAY_2),
        card("new", DAY_3),
    ]
    lake.final.write(table(spark, "final_cards", rows))
    archive = OldDays(lake)
    assert archive.add_expired(keep_days=3) == [DAY_1]
    assert archive.add_expired(keep_days=0) == [DAY_1, DAY_2]
    archived_rows = values(archive.read(), "name", "run_dates", "copies")
    assert archived_rows == [("Same", [DAY_1], [1]), ("same", [DAY_1, DAY_2], [3, 1])]
    files_before = snapshot_files(lake.root.path)
    archive.add_expired(keep_days=0)
    assert snapshot_files(lake.root.path) == files_before

    lake.final.write(table(spark, "final_cards", []), [DAY_1])
    archive.restore(DAY_1)
    assert_same_rows(lake.final.cards(), table(spark, "final_cards", rows))


def test_overwritten_partition_is_rearchived_and_data_loss_is_detected(
    spark, lake, monkeypatch
):
    archive = OldDays(lake)
    for name in ("first", "second"):
        lake.final.write(
            table(spark, "final_cards", [card(name, DAY_1), card("new", DAY_3)])
        )
        archive.add_expired(keep_days=1)
        assert values(archive.read(), "name") == [name]
    lake.final.write(table(spark, "final_cards", [card("lost", DAY_2)]))
    monkeypatch.setattr(OldDays, "replace", lambda *args, **kwargs: None)
    with pytest.raises(RuntimeError, match="2024-02-29"):
        archive.add_expired(keep_days=1)
