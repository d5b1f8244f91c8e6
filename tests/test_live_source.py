"""Tests for fetching from a live source, using stubbed HTTP calls."""

import io
import logging
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from cardloom.operators.crawls import get_latest_attempts
from cardloom.operators.joins import create_small_df
from cardloom.plans.ingest.download import download_day, resume_day
from cardloom.plans.ingest.progress import retry_outcomes
from cardloom.sources import live
from cardloom.sources.live import LiveFetcher, HttpResponse, SilentSource, http_get
from cardloom.sources.paged import PagedSource
from tests.support import DAY_1, body, next_link, page_url, values


def feeds(spark, count: int):
    return create_small_df(
        spark,
        ((n, page_url(1, n)) for n in range(1, count + 1)),
        "feed_id bigint, url string",
    )


def make_numbered_feed(
    feed_id: int, n_pages: int, total: int
) -> dict[str, HttpResponse]:
    links = [*(next_link(n, feed_id) for n in range(2, n_pages + 1)), None]
    return {
        page_url(n, feed_id): HttpResponse(200, link, "1", str(total), body(f"p{n}"))
        for n, link in enumerate(links, 1)
    }


def make_opaque_feed(feed_id: int) -> dict[str, HttpResponse]:
    """Build a three-page feed with opaque next-page URLs. The last page links back to the second."""
    urls = [
        page_url(1, feed_id),
        "https://cards.example/x",
        "https://cards.example/y",
        "https://cards.example/x",
    ]
    return {
        urls[n]: HttpResponse(
            200, f"<{urls[n + 1]}>; rel=next", payload=body(f"p{n + 1}")
        )
        for n in range(3)
    }


def test_fetches_all_linked_pages_regardless_of_total_header(spark, lake):
    routes = {
        **make_numbered_feed(1, n_pages=1, total=1),
        **make_numbered_feed(2, n_pages=3, total=3),
        **make_numbered_feed(3, n_pages=4, total=2),
        **make_numbered_feed(4, n_pages=7, total=10**11),
        **make_numbered_feed(5, n_pages=2, total=4),
        **make_opaque_feed(6),
    }
    fetcher = LiveFetcher(
        feeds(spark, 6),
        lake.responses,
        lambda url: routes.get(url, HttpResponse()),
        pages_ahead=5,
    )

    page_counts = {1: 1, 2: 3, 3: 4, 4: 7, 5: 2, 6: 3}
    expected = [
        (feed_id, n, f"p{n}")
        for feed_id, n_pages in page_counts.items()
        for n in range(1, n_pages + 1)
    ]
    assert (
        values(PagedSource(fetcher).cards([DAY_1]), "feed_id", "page_no", "name")
        == expected
    )


def test_download_resumes_missing_pages_after_no_response(spark, lake):
    routes = {
        **make_numbered_feed(1, n_pages=3, total=3),
        **make_opaque_feed(2),
        **make_numbered_feed(3, n_pages=2, total=2),
    }
    failing_routes = {
        **routes,
        page_url(2): HttpResponse(),
        "https://cards.example/x": HttpResponse(),
        page_url(1, 3): HttpResponse(503),
    }
    with pytest.raises(SilentSource):
        LiveFetcher(feeds(spark, 3), lake.responses, failing_routes.get).responses(
            [DAY_1]
        )

    pages = PagedSource(
        LiveFetcher(feeds(spark, 3), lake.responses, routes.get)
    ).linked_pages([DAY_1])
    assert dict(values(pages, "url", "payload")) == {
        url: response.payload for url, response in routes.items()
    }
    retried_pages = values(
        retry_outcomes(spark, lake.root.path), "feed_id", "page_no", "outcome"
    )
    assert retried_pages == [
        (1, 2, "recovered"),
        (2, 2, "recovered"),
        (3, 1, "recovered"),
    ]


def test_long_feed_is_fetched_in_parallel_batches_with_progress_logging(
    spark, lake, caplog
):
    routes = make_numbered_feed(1, n_pages=25, total=25)

    def get_with_task_id(url: str) -> HttpResponse:
        return routes[url]._replace(
            payload=f'{{"cards":[{TaskContext.get().taskAttemptId()}]}}'
        )

    with caplog.at_level(logging.INFO, "cardloom"):
        responses = LiveFetcher(
            feeds(spark, 1),
            lake.responses,
            get_with_task_id,
            connections=4,
            pages_ahead=12,
        ).responses([DAY_1])
    assert len(set(values(responses.filter("page_no > 13"), "payload"))) > 1
    assert [message.partition("%")[0] for message in caplog.messages] == [
        "4.0",
        "52.0",
        "100.0",
    ]


@pytest.mark.parametrize("total", [0, 6], ids=["by links", "by numbers"])
def test_resume_requests_only_missing_or_failed_pages(spark, lake, folder, total):
    routes = make_numbered_feed(1, n_pages=6, total=total)
    failing_routes = {
        **routes,
        page_url(2): HttpResponse(500, next_link(3), payload="busy"),
        page_url(4): HttpResponse(500, payload="busy"),
    }
    download_day(
        LiveFetcher(feeds(spark, 1), folder / "first", failing_routes.get),
        lake,
        2024,
        2,
        28,
    )
    with pytest.raises(SilentSource):
        resume_day(
            LiveFetcher(feeds(spark, 1), folder / "second", lambda url: HttpResponse()),
            lake,
            2024,
            2,
            28,
        )
    assert values(lake.raw.fetches(), "page_no") == [1, 2, 3, 4]

    missing_pages = {page_url(n): routes[page_url(n)] for n in (2, 4, 5, 6)}
    resume_day(
        LiveFetcher(feeds(spark, 1), folder / "third", missing_pages.__getitem__),
        lake,
        2024,
        2,
        28,
    )
    assert values(lake.raw.fetches(), "page_no", "reused", "n_cards") == [
        (n, n in (1, 3), 1) for n in range(1, 7)
    ]


def test_fetch_without_resume_supersedes_previous_responses(spark, lake):
    for payload, resume in [(body("old"), True), ("busy", False), (body("new"), True)]:
        routes = {page_url(1): HttpResponse(200, payload=payload)}
        responses = LiveFetcher(
            feeds(spark, 1), lake.responses, routes.get, resume=resume
        ).responses([DAY_1])
        assert values(get_latest_attempts(responses), "payload") == [payload]


def test_task_retry_does_not_duplicate_pages(spark, lake):
    routes = make_numbered_feed(1, n_pages=6, total=6)

    def flaky_get(url: str) -> HttpResponse:
        if url.endswith("=5") and TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError
        return routes[url]

    responses = LiveFetcher(
        feeds(spark, 1), lake.responses, flaky_get, connections=1
    ).responses([DAY_1])
    assert values(responses, "page_no") == [1, 2, 3, 4, 5, 6]
    assert len(set(values(responses, "response_id"))) == 6


def test_http_get_retries_on_timeout_or_service_unavailable(monkeypatch):
    headers = Message()
    headers["Total-Count"] = "7"
    unavailable_error = HTTPError("", 503, "", Message(), io.BytesIO())
    responses = [
        TimeoutError(),
        unavailable_error,
        addinfourl(io.BytesIO(b"{}"), headers, "", 200),
    ]

    def fake_urlopen(url, timeout):
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return response

    monkeypatch.setattr(live, "urlopen", fake_urlopen)
    assert http_get(page_url(1), pause=0) == HttpResponse(
        200, total_header="7", payload="{}"
    )
    responses[:] = [HTTPError("", 404, "", Message(), io.BytesIO(b"gone"))]
    assert http_get(page_url(1), pause=0) == HttpResponse(404, payload="gone")
    responses[:] = [TimeoutError()] * 3
    assert http_get(page_url(1), pause=0) == HttpResponse()


def test_http_get_rejects_file_urls():
    assert http_get(f"file://{__file__}") == HttpResponse()
