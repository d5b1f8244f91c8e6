"""Tests for date-partitioned layers, versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardloom.operators.joins import create_small_df
from cardloom.storage import versioned
from cardloom.storage.files import CommitLog, Location
from cardloom.storage.layers import AbsentDay
from cardloom.storage.versioned import VersionedTable
from cardloom.storage.workspace import (
    Workspace,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support import (
    DAY_1,
    DAY_2,
    SimulatedCrash,
    card,
    snapshot_files,
    stop_at_call,
    table,
    values,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_write_overwrites_only_target_partition(spark, lake):
    lake.final.write(
        table(spark, "final_cards", [card("old", DAY_1), card("other", DAY_2)])
    )
    other_partition_files = snapshot_files(lake.final.folder(DAY_2).path)

    lake.final.write(table(spark, "final_cards", [card("new", DAY_1)]))
    assert values(lake.final.cards(), "run_date", "name") == [
        (DAY_1, "new"),
        (DAY_2, "other"),
    ]
    lake.final.write(table(spark, "final_cards", []), [DAY_1])
    assert values(lake.final.cards(), "name") == ["other"]
    assert lake.final.days() == [DAY_1, DAY_2]
    assert snapshot_files(lake.final.folder(DAY_2).path) == other_partition_files


@pytest.mark.parametrize("days", [[DAY_1], []])
def test_failed_overwrite_leaves_existing_partition_readable(spark, lake, days):
    lake.final.write(table(spark, "final_cards", [card("old")]))
    with pytest.raises(Exception, match="lost"):
        lake.final.write(
            lake.final.cards().withColumn("name", F.raise_error("lost").cast("string")),
            days,
        )
    assert values(lake.final.cards(), "name") == ["old"]


def test_partition_swap_rolls_back_on_crash_and_keeps_backup_on_success(spark, lake):
    lake.final.write(table(spark, "final_cards", [card("old")]))
    with stop_at_call(Location, "move_to"), pytest.raises(SimulatedCrash):
        lake.final.write(table(spark, "final_cards", [card("new")]), [DAY_1])
    assert values(lake.final.cards(), "name") == ["old"]
    lake.final.write(table(spark, "final_cards", [card("new")]), [DAY_1])
    assert [
        values(spark.read.json(f"{backup.path}/part-*"), "name")
        for backup in lake.superseded()
    ] == [["old"]]


def test_partially_written_partition_is_not_read(lake):
    (lake.final.folder(DAY_1) / "part-0.json").create('{"name":"half"}')
    assert lake.final.days() == []
    assert lake.final.cards().isEmpty()
    with pytest.raises(AbsentDay, match="final/2024/02/28"):
        lake.final.cards([DAY_1])


def test_write_and_append_populate_precreated_directories(spark, lake, folder):
    for day in (DAY_1, DAY_2):
        lake.final.folder(day).make_folder()
    lake.final.write(table(spark, "final_cards", [card("written", DAY_1)]))
    lake.final.append(
        table(spark, "final_cards", [card("appended", DAY_2)]), folder / "staging"
    )
    assert values(lake.final.cards(), "name") == ["appended", "written"]


@pytest.mark.parametrize("call", [2, 4])
def test_interrupted_append_resumes_without_duplicates(spark, lake, folder, call):
    lake.final.write(table(spark, "final_cards", [card("held")]))
    new_cards = table(spark, "final_cards", [card("a"), card("b"), card("c", DAY_2)])
    with stop_at_call(Location, "move_to", call), pytest.raises(SimulatedCrash):
        lake.final.append(new_cards, folder / "staging")
    lake.final.append(new_cards, folder / "staging")
    lake.final.append(new_cards, folder / "staging")
    assert values(lake.final.cards(), "name") == ["a", "b", "c", "held"]


def test_versioned_table_has_snapshot_isolation_and_atomic_writes(spark, folder):
    kv_table = VersionedTable(folder, KEY_VALUE_SCHEMA)
    kv_table.replace(create_small_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    snapshot = kv_table.read()
    kv_table.replace(
        create_small_df(spark, [(2, "new")], KEY_VALUE_SCHEMA), note="second"
    )
    with pytest.raises(Exception, match="lost"):
        kv_table.replace(
            snapshot.withColumn("value", F.raise_error("lost").cast("string")),
            note="third",
        )

    assert values(snapshot) == [(1, "old")]
    assert values(kv_table.read()) == [(2, "new")]
    assert kv_table.notes == {"note": "second"}


@pytest.mark.parametrize(
    "share, n_pending", [(0, 1), (1000, 2)], ids=["rewritten", "merged"]
)
def test_compaction_preserves_upserts_and_deletes(
    spark, folder, monkeypatch, share, n_pending
):
    monkeypatch.setattr(versioned, "MAX_PENDING_UPSERTS", 3)
    monkeypatch.setattr(versioned, "MAX_PENDING_SHARE", share)
    kv_table, expected = VersionedTable(folder, KEY_VALUE_SCHEMA, ["key"]), {}
    batches = [
        ([None, 1, 2, 3], []),
        ([1, 4], [2]),
        ([None], [4]),
        ([1], [3]),
        ([2], []),
    ]
    for batch_id, (upserted, deleted) in enumerate(batches):
        changes = dict.fromkeys(upserted, f"turn {batch_id}")
        kv_table.upsert(
            create_small_df(spark, changes.items(), KEY_VALUE_SCHEMA),
            create_small_df(spark, zip(deleted), "key int"),
        )
        expected = {
            key: value
            for key, value in {**expected, **changes}.items()
            if key not in deleted
        }
        assert sorted(values(kv_table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(kv_table.version().upserts) == n_pending
    assert len(kv_table.superseded()) == len(batches) - n_pending


@pytest.mark.parametrize("divided_by", [[], ["value"]])
def test_append_compaction_does_not_rewrite_large_directory(
    spark, folder, monkeypatch, divided_by
):
    monkeypatch.setattr(versioned, "MAX_APPENDED_FOLDERS", 3)
    kv_table = VersionedTable(folder, KEY_VALUE_SCHEMA, divided_by=divided_by)
    rows = [(n, "ab"[n % 2]) for n in range(9004)]
    for batch in (rows[:9000], [], *([row] for row in rows[9000:])):
        kv_table.append(create_small_df(spark, batch, KEY_VALUE_SCHEMA))
    assert values(kv_table.read()) == rows
    assert [name.startswith("data-1-") for name in kv_table.version().base] == [
        True,
        False,
    ]


def test_superseded_lists_only_previous_version_directories(spark, lake):
    kv_table = VersionedTable(lake.root / "streams/job/pairs", KEY_VALUE_SCHEMA)
    df = create_small_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    kv_table.replace(df)
    first_version_dirs = kv_table.version().base
    kv_table.replace(df)
    with stop_at_call(VersionedTable, "_write"), pytest.raises(SimulatedCrash):
        kv_table.replace(df)
    assert [folder.name for folder in lake.superseded()] == first_version_dirs


def test_commit_log_rejects_duplicate_version(folder):
    commit_log = CommitLog(folder)
    for version in range(11):
        commit_log.add(version, {"n": version})
        assert commit_log.latest() == (version + 1, {"n": version})
    with pytest.raises(FileExistsError):
        commit_log.add(10, {})


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        path = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_remove_rejects_external_paths(spark, folder):
    workspace = Workspace(spark, "test", parent=folder)
    external_file = folder / "foreign"
    external_file.create()
    for path in (external_file, workspace.root / "../foreign"):
        with pytest.raises(ValueError):
            workspace.remove(path)
    assert external_file.exists()
