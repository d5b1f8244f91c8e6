"""Read the paginated JSON source as a DataFrame."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardloom.functions.headers import progress_aggregates
from cardloom.functions.payloads import parse_typed_cards
from cardloom.operators.crawls import (
    filter_responses_by_id,
    get_latest_attempts,
    find_reachable_pages,
)
from cardloom.operators.reshape import explode_records
from cardloom.schemas import PAGE_KEY, SOURCE_CARD

log = logging.getLogger(__name__)


class PageFetcher(Protocol):
    """Interface for fetching pages. See `RecordedFetcher` and `cardloom.sources.live.LiveFetcher`."""

    def responses(
        self, days: Sequence[date], cached_responses: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per request, with schema `schemas.API_RESPONSES`. Re-evaluation yields the same rows.

        Pages in `cached_responses` are neither requested nor returned, and their response IDs are not reused.
        """


def report_progress(pages: DataFrame) -> None:
    """Log the number of cards fetched against the declared total. Expects one response per page."""
    fetched_count, declared_total, percent_complete = pages.agg(
        *progress_aggregates()
    ).first()
    log.info(
        "%s%% so far: %d of %s cards", percent_complete, fetched_count, declared_total
    )


class RecordedFetcher:
    """Replays a response log. If the log is partitioned by `run_date`, only the requested days are read."""

    def __init__(self, response_log: DataFrame):
        self.log = response_log

    def responses(
        self, days: Sequence[date], cached_responses: DataFrame | None = None
    ) -> DataFrame:
        requested = self.log.filter(F.col("run_date").isin(list(days)))
        return (
            requested
            if cached_responses is None
            else filter_responses_by_id(
                requested, requested.join(cached_responses, list(PAGE_KEY), "left_anti")
            )
        )


class PagedSource:
    """A catalogue exposed as paginated feeds, each a linked sequence of `{"cards": [...]}` pages."""

    def __init__(self, fetcher: PageFetcher, card_schema: StructType = SOURCE_CARD):
        self.fetcher = fetcher
        self.card = card_schema

    def cards(self, days: Sequence[date]) -> DataFrame:
        """Return one typed row per card on each usable page, with its page key and position (`card_no`)."""
        responses = self.fetcher.responses(days)
        pages = filter_responses_by_id(responses, get_latest_attempts(responses))
        return explode_records(
            pages.select(
                *PAGE_KEY, parse_typed_cards(F.col("payload"), self.card).alias("cards")
            )
        )

    def linked_pages(
        self, days: Sequence[date], cached_responses: DataFrame | None = None
    ) -> DataFrame:
        """Return the responses reachable by following next links from page 1, regardless of payload.

        Pages in `cached_responses` are not fetched again; they count as reachable and are flagged as `reused`.
        """
        responses = self.fetcher.responses(days, cached_responses).withColumn(
            "reused", F.lit(False)
        )
        if cached_responses is not None:
            responses = responses.unionByName(
                cached_responses.withColumn("reused", F.lit(True))
            )
        return filter_responses_by_id(
            responses, find_reachable_pages(responses, cached_responses)
        )
