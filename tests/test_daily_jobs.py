"""Tests for the download, format and export stages, alone and as a pipeline. Malformed payloads are intentional."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cardloom.functions import payloads
from cardloom.plans.daily.chain import DailyPipeline, layer_counts
from cardloom.plans.formatting.format import format_day
from cardloom.plans.ingest.download import DownloadReport, download_day, resume_day
from cardloom.plans.ingest.quarantine import store_validated_responses
from cardloom.plans.publishing.delta import publish_changes
from cardloom.plans.publishing.export import (
    EmptyDayError,
    card_documents,
    read_cards_to_export,
    export_day,
    export_to_store,
    push_and_search,
)
from cardloom.plans.publishing.upsert import merge_cards
from cardloom.plans.search.saved import search_many
from cardloom.schemas import CARD_FIELDS, CARD_ORDER, JSON_NAMES
from cardloom.sources.paged import RecordedFetcher
from cardloom.sources.tables import read_table
from cardloom.storage.collection import Collection
from cardloom.storage.document_store import DocumentStore
from cardloom.storage.files import Location
from cardloom.storage.layers import AbsentDay, FinalLayer, RawLayer
from tests import awkward
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    SimulatedCrash,
    assert_same_rows,
    body,
    card,
    snapshot_files,
    make_response,
    stop_at_call,
    table,
    read_table_rows,
    values,
)

JSON_KEYS = [JSON_NAMES.get(field, field) for field in CARD_FIELDS]


def recorded(spark, *responses) -> RecordedFetcher:
    return RecordedFetcher(table(spark, "api_responses", responses))


def read_json_lines(folder: Location) -> list[dict]:
    return [
        json.loads(line)
        for part in Path(folder.path).glob("part-*")
        for line in part.read_bytes().splitlines()
    ]


def test_download_preserves_reachable_payloads_and_reports_progress(spark, lake):
    page = {
        "cards": [{"name": awkward.EDGE_CASE_TEXT, "rulings": [{"n": 1}]}],
        "note": "}",
    }
    fetcher = recorded(
        spark,
        make_response(
            1,
            1,
            to=2,
            payload=json.dumps(page, indent=2) + "\r\n",
            count_header="1",
            total_header="3",
        ),
        make_response(2, 2, payload="<html>\n"),
        make_response(3, 3),
    )
    assert download_day(fetcher, lake, "2024", "02", "28") == DownloadReport(
        2, 1, 1, 3, 33.3
    )

    accepted, rejected = sorted(
        read_json_lines(lake.root / "raw/2024/02/28"),
        key=lambda line: line["_fetch"]["page_no"],
    )
    assert not accepted.pop("_fetch")["rejected"] and accepted == page
    assert (
        rejected["_fetch"]["rejected"] and rejected["_fetch"]["payload"] == "<html>\n"
    )


def test_quarantine_writes_each_response_unchanged_to_one_partition(spark, folder):
    responses = table(spark, "api_responses", awkward.API_RESPONSES)
    store_validated_responses(responses, folder / "responses")
    partitions = [
        spark.read.parquet((folder / f"responses/accepted={flag}").path)
        for flag in ("true", "false")
    ]
    verdicts = [set(values(partition, "verdict")) for partition in partitions]
    assert verdicts == [{"good", "damaged"}, {"no_body", "not_json", "no_cards"}]
    assert_same_rows(
        partitions[0].union(partitions[1]).select(responses.columns), responses
    )


def test_format_writes_all_seven_keys(spark, lake):
    lake.raw.write(table(spark, "raw_pages", [{"cards": [None]}]), [DAY_1])
    format_day(lake, 2024, 2, 28)
    assert read_json_lines(lake.root / "final/2024/02/28") == [
        dict.fromkeys(JSON_KEYS, "")
    ]


def test_format_fails_on_missing_day(lake):
    with pytest.raises(AbsentDay):
        format_day(lake, 2024, 2, 28)
    assert lake.final.days() == []


def test_export_is_idempotent_and_rejects_empty_or_missing_day(spark, lake):
    lake.final.write(table(spark, "final_cards", [card("twin")] * 2), [DAY_1])
    lake.final.write(table(spark, "final_cards", []), [DAY_2])
    export_day(lake, 2024, 2, 28)
    export_day(lake, 2024, 2, 28)
    with pytest.raises(EmptyDayError):
        export_day(lake, 2024, 2, 29)
    with pytest.raises(AbsentDay):
        export_day(lake, 2024, 3, 1)
    assert values(lake.collection.read(), "name") == ["twin", "twin"]
    assert len(set(values(lake.collection.read(), "doc_id"))) == 2


def test_non_empty_check_runs_a_single_task(spark, lake):
    lake.final.write(
        table(spark, "final_cards", [card("twin")] * 40).repartition(4), [DAY_1]
    )
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    read_cards_to_export(lake, DAY_1)
    [job] = (
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup()
        if job_id > last_job_id
    )
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds] == [1]


def test_blank_files_count_as_empty_and_do_not_mask_other_files(lake):
    folder = lake.final.folder(DAY_1)
    for name, text in {
        "part-0.json": "\n" * 2**20,
        "part-1.json": "",
        "_SUCCESS": "",
    }.items():
        (folder / name).create(text)
    with pytest.raises(EmptyDayError):
        read_cards_to_export(lake, DAY_1)
    (folder / "part-2.json").create("{}")
    assert values(read_cards_to_export(lake, DAY_1), "name") == [None]


def test_export_fails_on_malformed_final_record(spark, lake):
    lake.final.write(table(spark, "final_cards", [card("whole")]), [DAY_1])
    (lake.final.folder(DAY_1) / "part-9.json").create('{"name":"cut')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        export_day(lake, 2024, 2, 28)
    assert lake.collection.read().isEmpty()


def test_export_through_a_connector(spark, lake, folder):
    lake.final.write(table(spark, "final_cards", [card("", multiverseid="")]), [DAY_1])
    lake.final.write(table(spark, "final_cards", []), [DAY_2])
    store = DocumentStore(spark, "json", {"path": (folder / "store").path})
    export_to_store(lake, DAY_1, store)
    for day, expected_error in ((DAY_2, EmptyDayError), (DAY_3, AbsentDay)):
        with pytest.raises(expected_error):
            export_to_store(lake, day, store)
    assert read_json_lines(folder / "store") == [
        {"doc_id": 1, **dict.fromkeys(JSON_KEYS, "")}
    ]


def test_store_search_matches_latest_day_with_ids_in_name_order(spark, any_dir):
    cards = read_table_rows(any_dir, "final_cards")
    latest_day = max((row["run_date"] for row in cards), default=None)
    ordered = sorted(
        (row for row in cards if row["run_date"] == latest_day),
        key=lambda row: [row[f] for f in CARD_ORDER],
    )
    documents = table(
        spark, "served_cards", ({**row, "doc_id": n} for n, row in enumerate(ordered))
    )
    actual = push_and_search(spark, any_dir)
    expected = search_many(read_table(spark, any_dir, "search_terms"), documents)
    assert_same_rows(actual.drop("doc_id"), expected.drop("doc_id"))
    sort_keys = [row[1:] for row in values(actual, "doc_id", *CARD_ORDER)]
    assert sort_keys == sorted(sort_keys)


def test_documents_round_trip_through_json(spark, any_dir):
    documents = card_documents(spark, any_dir).toArrow()
    assert_same_rows(
        documents.drop("document"), read_table(spark, any_dir, "final_cards")
    )
    for row in documents.to_pylist():
        assert "\n" not in row["document"]
        assert json.loads(row["document"]) == {
            key: row[field] for key, field in zip(JSON_KEYS, CARD_FIELDS)
        }


@pytest.mark.parametrize(
    "writer, method, left",
    [
        (RawLayer, "write_responses", ["download", "format", "export"]),
        (FinalLayer, "write", ["format", "export"]),
        (Collection, "publish", ["export"]),
    ],
)
def test_restart_reruns_only_incomplete_stages(spark, lake, writer, method, left):
    fetcher = recorded(spark, make_response(1, 1, payload=body("a", "b")))
    with stop_at_call(writer, method), pytest.raises(SimulatedCrash):
        DailyPipeline(fetcher, lake).run("2024-02-28")
    assert lake.final.has(DAY_1) == ("download" not in left)
    assert lake.collection.read().isEmpty() == ("format" in left)

    assert DailyPipeline(fetcher, lake).run("2024-02-28") == left
    assert values(layer_counts(lake)) == [(DAY_1, 1, 0, 2, 2)]
    snapshot = snapshot_files(lake.root.path)
    assert DailyPipeline(fetcher, lake).run("2024-02-28") == []
    assert snapshot_files(lake.root.path) == snapshot


def test_catch_up_resumes_each_day_from_first_incomplete_stage(spark, lake):
    pipeline = DailyPipeline(
        recorded(spark, make_response(1, 1), make_response(2, 1, run_date=DAY_2)), lake
    )
    assert pipeline.run("2024-02-29", through="download") == ["download"]
    raw_snapshot = snapshot_files(lake.raw.folder(DAY_2).path)

    assert pipeline.catch_up([DAY_3, DAY_1, DAY_2]) == ["download", "format", "export"]
    assert values(layer_counts(lake)) == [
        (DAY_1, 1, 0, 1, 0),
        (DAY_2, 1, 0, 1, 1),
        (DAY_3, 0, 0, 0, 0),
    ]
    assert snapshot_files(lake.raw.folder(DAY_2).path) == raw_snapshot


def test_layer_counts_include_only_downloaded_days(spark, lake):
    fetcher = recorded(
        spark,
        make_response(1, 1, to=2, payload=body("twin", "twin")),
        make_response(2, 2, payload=None),
    )
    DailyPipeline(fetcher, lake).catch_up([DAY_1, DAY_2])
    lake.final.write(table(spark, "final_cards", [card("never downloaded", DAY_3)]))
    undated = table(spark, "served_cards", [{"doc_id": -1}]).withColumn(
        "last_seen", F.lit(None).cast("date")
    )
    lake.collection.append(undated)
    counts = layer_counts(lake)
    assert [dtype for _, dtype in counts.dtypes] == ["date", *["bigint"] * 4]
    assert values(counts) == [(DAY_1, 2, 1, 2, 2), (DAY_2, 0, 0, 0, 0)]


def test_backfilled_day_is_stored_but_not_served(spark, lake):
    pipeline = DailyPipeline(
        recorded(spark, make_response(1, 1), make_response(2, 1, run_date=DAY_2)), lake
    )
    pipeline.run("2024-02-29")
    pipeline.run("2024-02-28")
    assert lake.final.days() == [DAY_1, DAY_2]
    assert values(lake.collection.read(), "name") == ["card 2"]


def test_rerun_with_empty_input_clears_only_target_day(spark, lake):
    fetcher = recorded(spark, make_response(1, 1), make_response(2, 1, run_date=DAY_2))
    DailyPipeline(fetcher, lake).catch_up([DAY_2, DAY_1])
    day_1_snapshots = [
        snapshot_files(layer.folder(DAY_1).path) for layer in (lake.raw, lake.final)
    ]

    DailyPipeline(recorded(spark), lake).rerun("2024-02-29")
    assert values(layer_counts(lake)) == [(DAY_1, 1, 0, 1, 0), (DAY_2, 0, 0, 0, 1)]
    assert [
        snapshot_files(layer.folder(DAY_1).path) for layer in (lake.raw, lake.final)
    ] == day_1_snapshots


@pytest.mark.parametrize(
    "export, name",
    [(publish_changes, "newer"), (publish_changes, "card 1"), (merge_cards, "newer")],
)
def test_older_run_does_not_overwrite_newer_delta_or_merge(spark, lake, export, name):
    pipeline = DailyPipeline(
        recorded(spark, make_response(1, 1), make_response(2, 1, run_date=DAY_2)), lake
    )
    pipeline.run("2024-02-28")
    export(
        lake.collection,
        table(
            spark,
            "final_cards",
            [card(name, DAY_3, multiverseid="1" * (name == "newer"))],
        ),
    )
    served = values(lake.collection.read())
    pipeline.run("2024-02-29")
    assert (
        lake.collection.published_day() == DAY_3
        and values(lake.collection.read()) == served
    )


def test_number_in_string_field_is_served_verbatim(spark, lake):
    payload = '{"cards":[{"name":1.50,"multiverseid":12345678.0,"subtypes":[1e999,2],"cmc":1.0}]}'
    DailyPipeline(recorded(spark, make_response(1, 1, payload=payload)), lake).run(
        "2024-02-28"
    )
    assert values(lake.collection.read(), "name", "multiverseid", "subtypes") == [
        ("1.50", "12345678.0", "1e999, 2")
    ]


def test_fetch_timestamp_does_not_trigger_page_reparse(spark, lake):
    bodies = [
        '{"cards":[{"name":"twin","cmc":1.0},{"name":"twin","text":null},null]}',
        '{"cards":[]}',
        "",
        None,
    ]
    fetcher = recorded(
        spark,
        *(
            make_response(n, n, to=n + 1, payload=text)
            for n, text in enumerate(bodies, 1)
        ),
    )
    download_day(fetcher, lake, 2024, 2, 28)
    with patch.object(
        payloads, "_with_numbers_as_sent", return_value=F.raise_error("parsed again")
    ):
        format_day(lake, 2024, 2, 28)
    assert values(lake.final.cards(), "name", "text") == [
        ("", ""),
        ("twin", ""),
        ("twin", ""),
    ]


def test_cmc_nested_in_string_field_is_served_verbatim(spark, lake):
    first = make_response(1, 1, to=2, payload='{"cards":[{"name":{"cmc":1.50}}]}')
    second = make_response(2, 2, payload='{"cards":[null,{"subtypes":[{"cmc":2.50}]}]}')
    DailyPipeline(recorded(spark, first, second), lake).run("2024-02-28")
    assert values(lake.collection.read(), "name", "subtypes") == [
        ("", ""),
        ("", '{"cmc":2.50}'),
        ('{"cmc":1.50}', ""),
    ]


def test_resume_reuses_valid_pages_even_if_no_longer_reachable(spark, lake):
    reused_payload = '{"cards":[{"name":"é"}],"_fetch":"its own"} '
    first_run = [
        make_response(1, 1, to=2, payload=reused_payload),
        make_response(2, 2, to=3, payload="busy"),
        make_response(3, 3, to=4),
    ]
    first_run.append(make_response(4, 4, payload=""))
    download_day(recorded(spark, *first_run), lake, 2024, 2, 28)
    second_run = [
        make_response(5, 1),
        make_response(6, 2),
        make_response(7, 4, to=5),
        make_response(8, 5),
        make_response(9, 6),
    ]
    resume_day(recorded(spark, *first_run, *second_run), lake, 2024, 2, 28)
    assert values(lake.raw.fetches(), "response_id", "reused") == [
        (n, n < 5) for n in (1, 3, 6, 7, 8)
    ]
    assert values(
        lake.raw.usable_responses([DAY_1]).filter("page_no = 1"), "payload"
    ) == [reused_payload.strip()]
