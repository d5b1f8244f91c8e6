"""Fetch pages from the live API on the executors."""

import re
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from cardloom.functions.headers import (
    header_number,
    link_entry_regex,
    extract_link_target,
    page_count,
)
from cardloom.functions.payloads import card_count
from cardloom.operators.crawls import get_latest_attempts, find_reachable_pages
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import first_per_group
from cardloom.schemas import API_RESPONSES, CRAWL_KEY, PAGE_KEY
from cardloom.sources.paged import report_progress
from cardloom.storage.files import Location
from cardloom.storage.workspace import materialize_with_metrics, scratch_scope

_PAGE_NUMBER_PATTERN = r"(?<=[?&]page=)[0-9]+(?=&|\z)"
_URL_KEY = [*CRAWL_KEY, "url"]
_RESPONSE_LOG_SCHEMA = StructType(
    [*API_RESPONSES, StructField("usable", BooleanType())]
)


class SilentSource(ConnectionError):
    """Raised when a linked page returns no response, so subsequent pages cannot be discovered."""


class HttpResponse(NamedTuple):
    """The response to one HTTP request. All fields are None if no response was received."""

    status: int | None = None
    link: str | None = None
    count_header: str | None = None
    total_header: str | None = None
    payload: str | None = None


def http_get(
    url: str, timeout: float = 30, attempts: int = 3, pause: float = 1
) -> HttpResponse:
    """Fetch one page, retrying with exponential backoff on network errors and HTTP 429 or 5xx responses."""
    response = HttpResponse()
    # URLs come from untrusted response headers, so allow only HTTP(S) to prevent local file access.
    if not url.startswith(("http://", "https://")):
        return response
    for attempt in range(attempts):
        time.sleep(pause * (2**attempt - 1))
        with suppress(OSError, HTTPException):
            response = _fetch_url(url, timeout)
            if response.status != 429 and response.status < 500:
                break
    return response


def _fetch_url(url: str, timeout: float) -> HttpResponse:
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        get_header = response.headers.get
        body = response.read().decode(errors="replace")
        return HttpResponse(
            response.status,
            get_header("link"),
            get_header("count"),
            get_header("total-count"),
            body,
        )


class LiveFetcher:
    """Fetches `feeds` (`feed_id` and the first page's `url`) in rounds, logging progress after each.

    1. Fetch the first page of every feed.
    2. If the next links use a `page` query parameter, fetch pages in parallel up to the count given by the headers.
       Each round fetches up to `pages_ahead` pages per feed, and rounds continue while the last page has a next link.
       This prevents an incorrect total from flooding the source with requests.
    3. Follow any remaining next links sequentially until they end or form a cycle.

    Each round is appended to the Parquet table `log`, which the response reports can read. A restarted download
    requests only pages without a usable logged response, unless `resume` is False.
    `get` performs a single request; `connections` is the maximum number of concurrent requests.
    """

    def __init__(
        self,
        feeds: DataFrame,
        log: Location,
        get: Callable[[str], HttpResponse] = http_get,
        connections: int = 8,
        pages_ahead: int = 200,
        resume: bool = True,
    ):
        self.feeds = feeds
        self.log = log
        self.get = get
        self.connections = connections
        self.pages_ahead = pages_ahead
        self.resume = resume

    def responses(
        self, days: Sequence[date], stored_pages: DataFrame | None = None
    ) -> DataFrame:
        """Fetch and return the responses for `days`, excluding pages already in `stored_pages`.

        If a linked page returns no response, raises SilentSource after everything else is fetched and logged.
        """
        self.log.make_folder()
        is_in_scope = F.col("run_date").isin(list(days)) & (
            F.col("response_id") > (0 if self.resume else self._last_id())
        )
        max_stored_id = (
            0
            if stored_pages is None
            else stored_pages.agg(F.max("response_id")).first()[0] or 0
        )

        def read_logged() -> DataFrame:
            log_entries = self._read_log().where(is_in_scope)
            return (
                log_entries
                if stored_pages is None
                else log_entries.join(stored_pages, list(PAGE_KEY), "left_anti")
            )

        def read_all() -> DataFrame:
            return (
                read_logged()
                if stored_pages is None
                else read_logged().unionByName(
                    stored_pages.withColumn("usable", F.lit(True))
                )
            )

        def fetch(requests: DataFrame, follow_links: bool = False) -> bool:
            """Fetch and log one round of requests. Return False if there was nothing to fetch."""
            with scratch_scope():
                requests, metrics = materialize_with_metrics(
                    requests.select(*PAGE_KEY, "url")
                )
                if metrics["rows"]:
                    if follow_links:
                        new_responses = self._fetched(
                            _with_stop_urls(requests, read_all())
                        ).join(read_all(), _URL_KEY, "left_anti")
                    else:
                        new_responses = self._fetched(requests)
                    self._add(new_responses, max(self._last_id(), max_stored_id))
                    report_progress(get_latest_attempts(read_all()))
            return metrics["rows"] > 0

        crawls = self.feeds.withColumn(
            "run_date", F.explode(F.lit(list(days)).cast("array<date>"))
        )
        candidates = (
            crawls.select(*CRAWL_KEY, F.lit(1).alias("page_no"), "url")
            .union(read_logged().select(*PAGE_KEY, "url"))
            .distinct()
        )
        fetch(
            candidates.join(
                get_latest_attempts(read_all()).where("usable"), _URL_KEY, "left_anti"
            )
        )
        while fetch(self._next_wave(get_latest_attempts(read_all()))) or fetch(
            _find_unfetched_links(read_all(), stored_pages), follow_links=True
        ):
            pass
        _require_responses(read_all(), stored_pages)
        return read_logged().select(API_RESPONSES.names)

    def _next_wave(self, pages: DataFrame) -> DataFrame:
        """Return the next round of expected pages, starting wherever a page links to its unfetched successor."""
        page_no, url = F.col("page_no"), F.col("url")
        expected_count = page_count(
            header_number("count_header"), header_number("total_header")
        )
        page_counts = pages.where(page_no == 1).select(
            *CRAWL_KEY, expected_count.alias("n_pages")
        )
        next_links = pages.select(
            *CRAWL_KEY,
            (page_no + 1).alias("page_no"),
            extract_link_target("link", "next").alias("url"),
        )
        sequential_links = next_links.where(
            F.regexp_extract(url, _PAGE_NUMBER_PATTERN, 0) == page_no.cast("string")
        )
        frontier = lookup_join(
            sequential_links.join(pages, list(PAGE_KEY), "left_anti"),
            page_counts,
            CRAWL_KEY,
        ).where(page_no <= F.col("n_pages"))
        page_numbers = F.sequence(
            page_no, F.least("n_pages", page_no + (self.pages_ahead - 1)).cast("int")
        )
        next_pages = frontier.withColumn(
            "page_no", F.explode(page_numbers)
        ).dropDuplicates(list(PAGE_KEY))
        requests = next_pages.withColumn(
            "url",
            F.regexp_replace(url, F.lit(_PAGE_NUMBER_PATTERN), page_no.cast("string")),
        )
        return requests.join(pages, list(PAGE_KEY), "left_anti")

    def _fetched(self, requests: DataFrame) -> DataFrame:
        """Fetch each request. If it has `stops`, follow next links until they end, cycle or reach a stop URL."""
        get = self.get
        arrow_schema = to_arrow_schema(API_RESPONSES)
        next_link_regex = link_entry_regex("next")

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for request in (row for batch in batches for row in batch.to_pylist()):
                visited = set(request.get("stops") or ())
                while request["url"] not in visited:
                    visited.add(request["url"])
                    response = get(request["url"])
                    row = {
                        **request,
                        **response._asdict(),
                        "fetched_at": datetime.now(UTC),
                    }
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)
                    if "stops" in request and (
                        next_link := re.search(
                            next_link_regex, response.link or "", re.ASCII
                        )
                    ):
                        request = {
                            **request,
                            "page_no": request["page_no"] + 1,
                            "url": next_link[1],
                        }

        return requests.repartition(self.connections, *PAGE_KEY).mapInArrow(
            fetch_partition, API_RESPONSES
        )

    def _add(self, responses: DataFrame, after_id: int) -> None:
        metadata_cols = {
            "response_id": F.monotonically_increasing_id() + (after_id + 1),
            "usable": card_count(F.col("payload")).isNotNull(),
        }
        responses.withColumns(metadata_cols).write.mode("append").partitionBy(
            "run_date"
        ).parquet(self.log.path)

    def _last_id(self) -> int:
        return self._read_log().agg(F.max("response_id")).first()[0] or 0

    def _read_log(self) -> DataFrame:
        return self.log.spark.read.schema(_RESPONSE_LOG_SCHEMA).parquet(self.log.path)


def _find_unfetched_links(
    responses: DataFrame, stored_pages: DataFrame | None
) -> DataFrame:
    """Return the first unrequested URL linked from a reachable page in each crawl.

    It gets the page number after the linking page if that is unused, and otherwise the crawl's highest plus one.
    """
    reachable = responses.join(
        find_reachable_pages(responses, stored_pages), "response_id", "left_semi"
    )
    next_links = reachable.select(
        *CRAWL_KEY,
        (F.col("page_no") + 1).alias("page_no"),
        extract_link_target("link", "next").alias("url"),
    )
    frontier = first_per_group(
        next_links.dropna().join(responses, _URL_KEY, "left_anti"),
        CRAWL_KEY,
        ["page_no"],
    )
    used_numbers = responses.select(*PAGE_KEY, F.lit(True).alias("is_taken")).distinct()
    fallback_numbers = responses.groupBy(*CRAWL_KEY).agg(
        (F.max("page_no") + 1).alias("free")
    )
    requests = lookup_join(
        lookup_join(frontier, used_numbers, PAGE_KEY), fallback_numbers, CRAWL_KEY
    )
    return requests.withColumn(
        "page_no", F.when(F.col("is_taken"), F.col("free")).otherwise(F.col("page_no"))
    )


def _with_stop_urls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the next known page's URL as `stops`, so that link traversal ends once a gap is filled."""
    later_pages = lookup_join(
        responses, requests.select(*CRAWL_KEY, F.col("page_no").alias("gap")), CRAWL_KEY
    ).where("page_no > gap")
    return lookup_join(
        requests,
        later_pages.groupBy(*CRAWL_KEY).agg(
            F.array(F.min_by("url", "page_no")).alias("stops")
        ),
        CRAWL_KEY,
    )


def _require_responses(responses: DataFrame, stored_pages: DataFrame | None) -> None:
    missing_responses = responses.where(F.col("status").isNull())
    if missing_responses.isEmpty():
        return
    if page := missing_responses.join(
        find_reachable_pages(responses, stored_pages), "response_id", "left_semi"
    ).first():
        raise SilentSource(
            f"no answer from {page.url}; download again to go on from there"
        )
