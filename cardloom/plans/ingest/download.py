"""The download job: ingest the paginated source into the raw layer."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.dates import partition_path, run_day
from cardloom.functions.headers import progress_aggregates
from cardloom.functions.payloads import card_count
from cardloom.operators.calendar import run_dates
from cardloom.plans.loading import create_scratch_lake
from cardloom.schemas import PAGE_KEY
from cardloom.sources.paged import (
    PagedSource,
    PageFetcher,
    RecordedFetcher,
    report_progress,
)
from cardloom.sources.tables import read_table
from cardloom.storage.lake import Lake
from cardloom.storage.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


class DownloadReport(NamedTuple):
    """Metrics for the pages stored by one download. Card counts come from the response headers."""

    n_pages: int
    n_rejected: int
    cards_fetched: int
    declared_total: int | None
    percent_done: float | None


def download_day(
    fetcher: PageFetcher, lake: Lake, year: int | str, month: int | str, day: int | str
) -> DownloadReport:
    """Run `download_days` for a single date supplied by a scheduler."""
    return download_days(fetcher, lake, [run_day(year, month, day)])


def download_days(
    fetcher: PageFetcher, lake: Lake, days: Sequence[date]
) -> DownloadReport:
    """Download every page reachable through `next` links, overwriting the raw data for `days`.

    Error pages and unparseable payloads are also stored, flagged as rejected.
    """
    with scratch_scope():
        return _store_pages(PagedSource(fetcher).linked_pages(days), lake, days)


def resume_day(
    fetcher: PageFetcher, lake: Lake, year: int | str, month: int | str, day: int | str
) -> DownloadReport:
    """Run `resume_days` for a single date supplied by a scheduler."""
    return resume_days(fetcher, lake, [run_day(year, month, day)])


def resume_days(
    fetcher: PageFetcher, lake: Lake, days: Sequence[date]
) -> DownloadReport:
    """Resume downloads that are incomplete or have rejected pages, reusing valid stored pages and fetching the rest.

    A day with no stored data is downloaded in full. On failure, the existing data is left unchanged.
    """
    with scratch_scope():
        stored_responses = materialize(
            lake.raw.usable_responses([day for day in days if lake.raw.has(day)])
        )
        report_progress(stored_responses)
        return _store_pages(
            PagedSource(fetcher).linked_pages(days, stored_responses), lake, days
        )


def download_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every recorded day and list the pages written to the raw layer."""
    responses = read_table(spark, data_dir, "api_responses")
    lake = create_scratch_lake(spark, data_dir)
    download_days(RecordedFetcher(responses), lake, run_dates(responses))
    partition_dir = partition_path(F.lit("raw"), F.col("run_date"))
    return lake.raw.fetches().select(
        *PAGE_KEY, "response_id", partition_dir.alias("folder"), "n_cards"
    )


def read_paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed cards from every valid page, fetching by page number instead of following links."""
    responses = read_table(spark, data_dir, "api_responses")
    return PagedSource(RecordedFetcher(responses)).cards(run_dates(responses))


def _store_pages(pages: DataFrame, lake: Lake, days: Sequence[date]) -> DownloadReport:
    observation = Observation()
    counts = F.count("*").alias("n_pages"), F.count_if("rejected").alias("n_rejected")
    pages = pages.withColumn("rejected", card_count(F.col("payload")).isNull())
    lake.raw.write_responses(
        pages.observe(observation, *counts, *progress_aggregates()), days
    )
    report = DownloadReport(**observation.get)
    level = (
        logging.INFO
        if report.cards_fetched == report.declared_total and not report.n_rejected
        else logging.WARNING
    )
    log.log(
        level, "downloaded %s%% of the declared total: %s", report.percent_done, report
    )
    return report
