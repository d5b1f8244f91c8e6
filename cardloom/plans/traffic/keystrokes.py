"""Analyze each visitor's requests in event-time order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.ordered import (
    MergeableAggregate,
    assign_sorted_blocks,
    min_aggregate,
    over_later_rows,
)
from cardloom.operators.requests import deduplicate_requests
from cardloom.operators.sessions import aggregate_activity_buckets, sessionize
from cardloom.sources.tables import read_table

# A search is considered complete once the visitor is inactive for longer than this.
DEBOUNCE_INTERVAL = timedelta(seconds=2)


def get_settled_requests(requests: DataFrame) -> DataFrame:
    """Return the last request of each typing session, with the session's keystroke count and start time."""
    keystrokes = deduplicate_requests(
        requests, "visitor_id", "requested_at", "search_text"
    )
    return sessionize(
        aggregate_activity_buckets(keystrokes, DEBOUNCE_INTERVAL), DEBOUNCE_INTERVAL
    ).select(
        "last.request_id",
        "visitor_id",
        "last.requested_at",
        "last.search_text",
        F.col("n_requests").alias("n_keystrokes"),
        "started_at",
    )


def aggregate_later_requests(
    requests: DataFrame, **aggregates: MergeableAggregate
) -> DataFrame:
    """Add aggregates over the same visitor's later requests, dropping rows with a null `visitor_id`.

    Blocks are split by row count rather than by time, so even a single visitor's burst is spread across many tasks.
    """
    order_by = ["requested_at", "request_id"]
    visitor_requests = assign_sorted_blocks(
        requests.filter(F.col("visitor_id").isNotNull()), ["visitor_id", *order_by]
    )
    return over_later_rows(
        visitor_requests, ["visitor_id"], F.col("block"), order_by, **aggregates
    ).drop("block", "serial")


def find_out_of_order_requests(requests: DataFrame) -> DataFrame:
    """Return requests that finished after a later one from the same visitor, with the earliest such finish time."""
    ended_at = F.timestamp_micros(
        F.unix_micros("requested_at") + F.col("latency_ms").cast("bigint") * 1000
    )
    with_end_time = requests.filter(F.col("latency_ms") >= 0).withColumn(
        "ended_at", ended_at
    )
    deduplicated = deduplicate_requests(
        with_end_time, "visitor_id", "requested_at", "search_text", "ended_at"
    )
    with_overtaken_at = aggregate_later_requests(
        deduplicated, overtaken_at=min_aggregate(F.col("ended_at"))
    )
    out_of_order = with_overtaken_at.filter(F.col("overtaken_at") < F.col("ended_at"))
    return out_of_order.select(
        "request_id", "visitor_id", "search_text", "ended_at", "overtaken_at"
    )


def settled_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty searches that visitors finished typing."""
    return get_settled_requests(read_table(spark, data_dir, "search_requests")).filter(
        F.col("search_text") != ""
    )


def stale_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose response arrived late enough to overwrite newer results on screen."""
    return find_out_of_order_requests(read_table(spark, data_dir, "search_requests"))
