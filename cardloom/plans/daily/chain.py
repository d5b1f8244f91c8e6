"""The daily pipeline, which can be interrupted at any point and resumed."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.dates import format_date_path
from cardloom.operators.calendar import run_dates
from cardloom.operators.crawls import filter_responses_by_id
from cardloom.operators.joins import create_small_df
from cardloom.operators.ranking import first_per_group
from cardloom.operators.reshape import flatten_cards
from cardloom.plans.formatting.format import format_days
from cardloom.plans.ingest.download import download_days
from cardloom.plans.loading import create_scratch_lake
from cardloom.plans.publishing.export import EmptyDayError, export_day
from cardloom.plans.search.saved import search_many
from cardloom.schemas import CARD_FIELDS, CARD_ORDER, PAGE_KEY
from cardloom.sources.paged import PageFetcher, RecordedFetcher
from cardloom.sources.tables import read_table
from cardloom.storage.files import CommitLog
from cardloom.storage.lake import Lake

log = logging.getLogger(__name__)

STAGES = ("download", "format", "export")


class DailyPipeline:
    """Runs the stages for a date in order, each reading the stored output of the previous stage.

    Completed stages are recorded under `runs/YYYY/MM/DD`. Each stage fully overwrites its output, so an interrupted
    stage can safely be rerun. Backfilling an older day never overwrites a newer one in the served collection.
    Dates use the format YYYY-MM-DD.
    """

    def __init__(self, fetcher: PageFetcher, lake: Lake):
        self.fetcher = fetcher
        self.lake = lake

    def run(self, logical_date: str, through: str = "export") -> list[str]:
        """Run the pending stages up to and including `through`, and return their names."""
        return self.catch_up([date.fromisoformat(logical_date)], through)

    def rerun(self, logical_date: str, through: str = "export") -> list[str]:
        """Reset the date's progress and rerun it from the first stage, for example after a source outage."""
        self._note([date.fromisoformat(logical_date)], finished=[])
        return self.run(logical_date, through)

    def catch_up(self, days: Sequence[date], through: str = "export") -> list[str]:
        """Run the pending stages for several days: download and format in one batch each, then export oldest first."""
        finished_by_day = {
            day: self._journal(day).latest()[1].get("finished", [])
            for day in sorted(days)
        }
        jobs = {
            "download": self._download,
            "format": self._format,
            "export": self._export,
        }
        executed_stages = []
        for stage in _stages_through(through):
            if pending_days := [
                day for day, stages in finished_by_day.items() if stage not in stages
            ]:
                jobs[stage](pending_days)
                executed_stages.append(stage)
        return executed_stages

    def _download(self, days: list[date]) -> None:
        download_days(self.fetcher, self.lake, days)
        self._note(days, _stages_through("download"))

    def _format(self, days: list[date]) -> None:
        format_days(self.lake, days)
        self._note(days, _stages_through("format"))

    def _export(self, days: list[date]) -> None:
        for day in days:
            if day < (self.lake.collection.published_day() or day):
                log.warning(
                    "%s is older than the served day; the collection stays as it is",
                    day,
                )
            else:
                try:
                    export_day(self.lake, day.year, day.month, day.day)
                except EmptyDayError:
                    log.warning("%s has no cards; the collection stays as it is", day)
            self._note([day], STAGES)

    def _note(self, days: list[date], finished: Sequence[str]) -> None:
        for commit_log in map(self._journal, days):
            commit_log.add(commit_log.latest()[0], {"finished": finished})

    def _journal(self, day: date) -> CommitLog:
        return CommitLog(self.lake.root / "runs" / format_date_path(day))


def layer_counts(lake: Lake) -> DataFrame:
    """Count the stored pages, rejected pages, final cards and served documents for each downloaded day."""
    downloaded_days = create_small_df(lake.spark, zip(lake.raw.days()), "run_date date")
    one = F.lit(1)
    rejected = F.col("rejected").cast("int")
    layers = [
        lake.raw.fetches().select(
            "run_date", one.alias("n_pages"), rejected.alias("n_rejected")
        ),
        lake.final.row_counts("n_final"),
        lake.collection.read().select(
            F.col("last_seen").alias("run_date"), one.alias("n_served")
        ),
    ]
    counts = downloaded_days.withColumn("downloaded", one)
    for layer in layers:
        counts = counts.unionByName(layer, allowMissingColumns=True)
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in counts.columns
        if name != "run_date"
    )
    return (
        counts.groupBy("run_date")
        .agg(*totals)
        .filter(F.col("downloaded") > 0)
        .drop("downloaded")
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for every recorded day and read the served collection back."""
    responses = read_table(spark, data_dir, "api_responses")
    lake = create_scratch_lake(spark, data_dir, "served_cards")
    DailyPipeline(RecordedFetcher(responses), lake).catch_up(run_dates(responses))
    return lake.collection.read().select(*CARD_FIELDS)


def rerun_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all days on each page's first attempt, rerun the latest day on the last attempts, and return the final layer."""
    responses = read_table(spark, data_dir, "api_responses")
    days = run_dates(responses)
    lake = create_scratch_lake(spark, data_dir)
    first_attempts = filter_responses_by_id(
        responses, first_per_group(responses, PAGE_KEY, ["response_id"])
    )
    DailyPipeline(RecordedFetcher(first_attempts), lake).catch_up(
        days, through="format"
    )
    for latest_day in days[-1:]:
        DailyPipeline(RecordedFetcher(responses), lake).rerun(
            latest_day.isoformat(), through="format"
        )
    return lake.final.cards()


def refresh_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the latest day in the raw layer, export it sorted by name, and run the saved searches on the result."""
    pages = read_table(spark, data_dir, "raw_pages")
    lake = create_scratch_lake(spark, data_dir)
    for latest_day in run_dates(pages)[-1:]:
        lake.final.write(
            flatten_cards(pages.filter(F.col("run_date") == latest_day)), [latest_day]
        )
        with suppress(EmptyDayError):
            export_day(
                lake,
                latest_day.year,
                latest_day.month,
                latest_day.day,
                order=CARD_ORDER,
            )
    return search_many(
        read_table(spark, data_dir, "search_terms"), lake.collection.read()
    ).drop("doc_id")


def _stages_through(last_stage: str) -> Sequence[str]:
    return STAGES[: STAGES.index(last_stage) + 1]
