"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cardloom.sources.tables import read_table, table_path
from cardloom.streaming import cards, pages, requests
from tests import awkward
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_arrow_table,
    body,
    card,
    make_request,
    make_response,
    settings,
    table,
    values,
)

JOBS = {
    pages.FormatStream: pages.stream_format_cards,
    pages.IngestStream: pages.stream_ingest_responses,
    pages.CrawlProgressStream: pages.stream_crawl_progress,
    cards.ExportStream: cards.stream_export_cards,
    cards.LatestCardsStream: cards.stream_latest_cards,
    cards.AlertStream: cards.stream_card_alerts,
    requests.AnswerStream: requests.stream_search_answers,
    requests.TrafficStream: requests.stream_search_traffic,
    requests.VisitStream: requests.stream_search_visits,
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, folder):
    """Provide a function that adds rows to a job's source as a new file, processes them and returns the result."""
    file_numbers = iter(range(100))

    def process_batch(job, rows):
        part_name = f"part-{next(file_numbers)}"
        if isinstance(job, pages.FormatStream):
            job.lake.raw.append(
                table(spark, job.source, rows), staging=folder / part_name
            )
        else:
            source_dir = Path(table_path(folder.path, job.source))
            source_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(job.source, rows), source_dir / f"{part_name}.parquet"
            )
        return job.catch_up(folder.path)

    return process_batch


def test_export_stream_publishes_only_latest_day(lake, deliver):
    job = cards.ExportStream(lake)
    assert values(deliver(job, [card("a", DAY_1), card("b", DAY_2)]), "name") == ["b"]
    assert values(deliver(job, [card("b", DAY_2)]), "name") == ["b", "b"]
    assert len(set(values(lake.collection.read(), "doc_id"))) == 2
    assert values(deliver(job, [card("late", DAY_1)]), "name") == ["b", "b"]
    assert values(deliver(job, [card("late", DAY_2), card("c", DAY_3)]), "name") == [
        "c"
    ]


def test_shorter_retry_replaces_page_and_malformed_retry_is_quarantined(lake, deliver):
    job = pages.IngestStream(lake)
    assert values(
        deliver(job, [make_response(2, 1, payload=body("a", "b"))]), "name"
    ) == ["a", "b"]
    assert values(deliver(job, [make_response(3, 1, payload=body("c"))]), "name") == [
        "c"
    ]
    assert values(
        deliver(job, [make_response(1, 1), make_response(4, 1, payload="<html>")]),
        "name",
    ) == ["c"]
    assert values(job.quarantine.read(), "response_id", "payload") == [(4, "<html>")]


def test_late_request_merges_two_visits(lake, deliver):
    job = requests.VisitStream(lake)
    assert values(
        deliver(job, [make_request(1, 0), make_request(3, 3600, "")]), "n_requests"
    ) == [1, 1]
    assert values(
        deliver(job, [make_request(2, 1800, "late"), make_request(1, 0)]),
        "n_requests",
        "last_text",
    ) == [(3, "late")]


def test_new_requests_use_latest_published_collection(spark, lake, deliver):
    job = requests.AnswerStream(lake)
    lake.collection.publish(table(spark, "final_cards", [card("ember")]), DAY_1)
    deliver(job, [make_request(1, 0, "ember")])
    lake.collection.publish(table(spark, "final_cards", [card("thorn")]), DAY_2)
    results = deliver(job, [make_request(1, 0, "ember"), make_request(2, 1, "ember")])
    assert values(results, "request_id", "doc_ids") == [(1, [1]), (2, [])]


def test_late_arriving_rows_are_deduplicated_and_counted(lake, deliver):
    job = requests.TrafficStream(lake)
    seconds_per_day = 86_400
    deliver(job, [make_request(1, 0)])
    deliver(job, [make_request(2, 30 * seconds_per_day)])
    assert values(
        deliver(job, [make_request(1, 0), make_request(3, 1), make_request(3, 1)]),
        "n_requests",
    ) == [1, 2]


def test_staging_directories_of_previous_batches_are_listed_for_cleanup(lake, deliver):
    for page in awkward.RAW_PAGES[:2]:
        deliver(pages.FormatStream(lake), [page])
    assert [folder.path.rpartition("streams/")[2] for folder in lake.superseded()] == [
        "format/staging/0"
    ]
