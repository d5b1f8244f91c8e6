"""Crawl reports on expected size, progress, completeness, missing pages and retries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.headers import header_number, page_count, percent
from cardloom.functions.payloads import card_count
from cardloom.operators.crawls import get_latest_attempts
from cardloom.operators.ordered import (
    max_aggregate,
    aggregate_preceding_rows,
    sum_aggregate,
)
from cardloom.schemas import CRAWL_KEY, PAGE_KEY
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize

PAGES_PER_BLOCK = 4096


def build_crawl_plans(responses: DataFrame) -> DataFrame:
    """Derive each crawl's expected page count and last page size from the headers of page 1."""
    page_size = F.col("page_size")
    declared_total = F.col("declared_total")
    planned_pages = F.col("planned_pages")
    return (
        _select_response_metrics(responses)
        .groupBy(*CRAWL_KEY)
        .agg(
            _first_page_value("declared").alias("page_size"),
            _first_page_value("declared_total").alias("declared_total"),
        )
        .withColumn("planned_pages", page_count(page_size, declared_total))
        .withColumn("last_page_cards", declared_total - page_size * (planned_pages - 1))
    )


def compute_running_progress(responses: DataFrame) -> DataFrame:
    """Compute each crawl's running total of declared cards by page, also as a percentage of the page's declared total."""
    pages = get_latest_attempts(_select_response_metrics(responses).drop("n_cards"))
    cumulative = aggregate_preceding_rows(
        pages,
        CRAWL_KEY,
        _page_block(),
        ["page_no"],
        earlier=sum_aggregate(F.col("declared")),
    )
    running_total = F.col("earlier") + F.zeroifnull("declared")
    percent_done = percent(running_total, F.col("declared_total"))
    return cumulative.select(
        *PAGE_KEY,
        running_total.alias("cards_so_far"),
        "declared_total",
        percent_done.alias("percent_done"),
    )


def check_completeness(responses: DataFrame) -> DataFrame:
    """Flag each crawl as complete if no page was rejected and the received card count matches the declared total."""
    crawls = (
        get_latest_attempts(_select_response_metrics(responses))
        .groupBy(*CRAWL_KEY)
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(F.col("n_cards").isNull()).alias("n_rejected"),
            F.zeroifnull(F.sum("n_cards")).alias("n_cards"),
            F.max("declared_total").alias("declared_total"),
        )
    )
    totals_match = F.col("n_cards").eqNullSafe(F.col("declared_total"))
    return crawls.withColumn("complete", (F.col("n_rejected") == 0) & totals_match)


def find_missing_ranges(responses: DataFrame) -> DataFrame:
    """Find contiguous ranges of expected pages that have no valid payload.

    Ranges are computed as gaps between valid pages, so the cost does not grow with the declared total.
    """
    metrics = _select_response_metrics(responses).withColumn(
        "page_no", F.col("page_no").cast("bigint")
    )
    valid_pages = (
        get_latest_attempts(metrics)
        .filter(F.col("n_cards").isNotNull())
        .select(*PAGE_KEY)
    )
    planned_pages = page_count(
        _first_page_value("declared"), _first_page_value("declared_total")
    )
    end_sentinels = metrics.groupBy(*CRAWL_KEY).agg(
        (F.greatest(F.max("page_no"), planned_pages) + 1).alias("page_no")
    )
    boundaries = materialize(
        valid_pages.union(end_sentinels).filter(F.col("page_no") >= 1)
    )

    intervals = aggregate_preceding_rows(
        boundaries,
        CRAWL_KEY,
        _page_block(),
        ["page_no"],
        previous=max_aggregate(F.col("page_no")),
    )
    gap_start = F.zeroifnull("previous") + 1
    gap_end = F.col("page_no") - 1
    return intervals.filter(gap_start <= gap_end).select(
        *CRAWL_KEY, gap_start.alias("first_page"), gap_end.alias("last_page")
    )


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Return each retried page with its attempt count, latest valid response id and outcome.

    The outcome is 'steady' if all attempts were valid, 'failed' if none were, and otherwise 'recovered' or
    'regressed' depending on the last attempt. The download stores only the last attempt, so a regressed page
    loses previously received cards.
    """
    latest_valid_id = F.max(F.when(F.col("n_cards").isNotNull(), F.col("response_id")))
    outcome = (
        F.when(latest_valid_id.isNull(), "failed")
        .when(latest_valid_id < F.max("response_id"), "regressed")
        .when(F.count("n_cards") < F.count("*"), "recovered")
        .otherwise("steady")
    )
    return (
        _select_response_metrics(responses)
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            latest_valid_id.alias("usable_response_id"),
            outcome.alias("outcome"),
        )
        .filter(F.col("n_attempts") > 1)
    )


def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's expected page count, based on its first page."""
    return build_crawl_plans(read_table(spark, data_dir, "api_responses"))


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running card count and percent complete after every page."""
    return compute_running_progress(read_table(spark, data_dir, "api_responses"))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each crawl's received card count with the total declared by the source."""
    return check_completeness(read_table(spark, data_dir, "api_responses"))


def refetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges that an incomplete download still has to fetch."""
    return find_missing_ranges(read_table(spark, data_dir, "api_responses"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each retried page, including failed retries that superseded a valid response."""
    return summarize_retries(read_table(spark, data_dir, "api_responses"))


def _select_response_metrics(responses: DataFrame) -> DataFrame:
    """Select only each response's keys and counts to avoid shuffling payloads."""
    return responses.select(
        *PAGE_KEY,
        "response_id",
        header_number("count_header").alias("declared"),
        header_number("total_header").alias("declared_total"),
        card_count(F.col("payload")).alias("n_cards"),
    )


def _first_page_value(column: str) -> Column:
    """Return an aggregate expression for the value of `column` in the latest attempt at page 1."""
    return F.max_by(column, F.when(F.col("page_no") == 1, F.col("response_id")))


def _page_block() -> Column:
    return F.floor(F.col("page_no") / PAGES_PER_BLOCK)
