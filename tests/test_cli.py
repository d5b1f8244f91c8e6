"""Test the CLI commands using the shared test Spark session."""

import json

import pytest

from cardloom.cli import main
from cardloom.plans.catalogue.history import CardHistory
from cardloom.plans.search.index import SearchIndex
from cardloom.plans.upkeep.archive import read_archive
from cardloom.sources.tables import table_path
from tests import awkward
from tests.support import DAY_1, DAY_2, DAY_3, card, table, values

FIRST_DAY_ARGS = "--year 2024 --month 02 --day 28".split()
SECOND_DAY_ARGS = "--year 2024 --month 02 --day 29".split()


@pytest.fixture
def command(lake):
    return lambda name, *args: main([name, "--root", lake.root.path, *args])


def test_end_to_end_from_recorded_responses_to_search(command, awkward_dir, capsys):
    source_args = "--recorded", table_path(awkward_dir, "api_responses")
    assert command("run", "--date", "2024-03-02", *source_args) == 0
    assert command("run", "--date", "2024-03-02", *source_args) == 0
    assert command("search", "^TWIN$") == 0
    first_run, second_run, search_response = capsys.readouterr().out.splitlines()
    assert (first_run, second_run) == (
        "2024-03-02: download, format, export",
        "2024-03-02: nothing left to do",
    )
    assert [hit["name"] for hit in json.loads(search_response)["cards"]] == [
        "Twin",
        "Twin",
    ]


def test_stage_and_maintenance_commands_run_individually(
    command, lake, awkward_dir, capsys
):
    for name in ("download", "resume"):
        assert (
            command(
                name,
                *SECOND_DAY_ARGS,
                "--recorded",
                table_path(awkward_dir, "api_responses")
            )
            == 0
        )
    assert [
        command(name, *SECOND_DAY_ARGS) for name in ("format", "export", "archive")
    ] == [0, 0, 0]
    assert command("index") == 0
    store_path = (lake.root / "store").path
    assert (
        command(
            "push",
            *SECOND_DAY_ARGS,
            "--connector",
            "orc",
            "--option",
            "path",
            store_path
        )
        == 0
    )
    assert values(lake.spark.read.orc(store_path), "name") == ["A", "card 18"]
    assert (
        values(lake.collection.read(), "name")
        == values(read_archive(lake), "name")
        == ["A", "card 18"]
    )
    assert "car" in values(SearchIndex(lake).read(), "gram")
    assert (
        main(["search", "--connector", "orc", "--option", "path", store_path, r"d \d"])
        == 0
    )
    assert [hit["name"] for hit in json.loads(capsys.readouterr().out)["cards"]] == [
        "card 18"
    ]


def test_fold_lists_old_partition_and_restore_recovers_it(spark, command, lake, capsys):
    lake.final.write(
        table(spark, "final_cards", [card("old", DAY_1), card("new", DAY_2)])
    )
    assert command("fold", "--keep-days", "1") == 0
    assert capsys.readouterr().out.splitlines() == [lake.final.folder(DAY_1).path]
    assert [
        command("restore", *day_args) for day_args in (FIRST_DAY_ARGS, SECOND_DAY_ARGS)
    ] == [0, 1]
    assert values(lake.final.cards(), "name") == ["new", "old"]


def test_export_modes(spark, command, lake, capsys):
    lake.final.write(
        table(
            spark, "final_cards", [card("b", DAY_1), card("a", DAY_1), card("c", DAY_2)]
        )
    )
    steps = [
        (FIRST_DAY_ARGS, "sorted", 0, "ab"),
        (SECOND_DAY_ARGS, "guarded", 1, "ab"),
        (SECOND_DAY_ARGS, "merge", 0, "abc"),
        (SECOND_DAY_ARGS, "delta", 0, "c"),
        (SECOND_DAY_ARGS, "replace", 0, "c"),
    ]
    for day_args, mode, exit_code, expected_names in steps:
        assert command("export", *day_args, "--mode", mode) == exit_code
        assert (
            "".join(
                name for _, name in values(lake.collection.read(), "doc_id", "name")
            )
            == expected_names
        )
    assert command("obsolete", "--keep-days", "1") == 0
    expired_partition, *obsolete_versions = capsys.readouterr().out.splitlines()
    assert (
        expired_partition.endswith("final/2024/02/28") and len(obsolete_versions) == 3
    )


def test_history_updates_incrementally_and_rejects_earlier_date(spark, command, lake):
    lake.final.write(table(spark, "final_cards", [card("a", DAY_1), card("b", DAY_2)]))
    assert [
        command("history", *day_args)
        for day_args in (FIRST_DAY_ARGS, SECOND_DAY_ARGS, FIRST_DAY_ARGS)
    ] == [0, 0, 1]
    assert values(CardHistory(lake.root / "history").read(), "name", "valid_to") == [
        ("a", DAY_2),
        ("b", None),
    ]


def test_stream_processes_available_data(command, lake, awkward_dir):
    assert command("stream", "export", "--data", awkward_dir) == 0
    assert lake.collection.published_day() == DAY_3


def test_query_result_is_written(spark, awkward_dir, folder):
    assert (
        main(
            [
                "query",
                "page_links",
                "--data",
                awkward_dir,
                "--output",
                (folder / "links").path,
            ]
        )
        == 0
    )
    assert spark.read.parquet((folder / "links").path).count() == len(
        awkward.API_RESPONSES
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["search", "("],
        ["format", *FIRST_DAY_ARGS],
        ["export", *FIRST_DAY_ARGS[:-1], "30"],
    ],
)
def test_invalid_input_prints_error_and_returns_exit_code_1(command, arguments, capsys):
    assert command(*arguments) == 1
    assert capsys.readouterr().err.startswith("cardloom: ")
