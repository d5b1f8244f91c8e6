"""Sessionize each visitor's requests by inactivity gap.

Requests are pre-aggregated into time buckets as wide as the gap. A bucket can't contain a session boundary, and
its aggregates merge in any order, so even a visitor sending a third of all traffic yields one row per bucket.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.dates import to_microseconds, time_bucket_start

_DAY = timedelta(days=1)


def aggregate_activity_buckets(
    requests: DataFrame, gap: timedelta, may_be_last: Column | None = None
) -> DataFrame:
    """Return `started_at`, `ended_at`, `n_requests` and the `last` request per visitor and time bucket (`slot`).

    `requests` must be deduplicated. If `may_be_last` is given, only requests satisfying it are eligible for `last`.
    """
    request = F.struct("requested_at", "request_id", "search_text")
    return (
        requests.filter(F.col("visitor_id").isNotNull())
        .groupBy(
            "visitor_id", time_bucket_start(F.col("requested_at"), gap).alias("slot")
        )
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("n_requests"),
            F.max(
                request if may_be_last is None else F.when(may_be_last, request)
            ).alias("last"),
        )
    )


def merged(intervals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the time buckets or sessions that share `keys` into one summary row."""
    return intervals.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_requests").alias("n_requests"),
        F.max("last").alias("last"),
    )


def sessionize(buckets: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each visitor's time buckets into sessions wherever they are at most `gap` apart.

    Buckets are merged within each day first. Only sessions near midnight, at most two per day, are then
    merged across days.
    """
    day = time_bucket_start(F.col("started_at"), _DAY)
    since_midnight = _micros_between(day, "started_at")
    until_midnight = to_microseconds(_DAY) - _micros_between(day, "ended_at")
    is_inside_day = F.least(since_midnight, until_midnight) > to_microseconds(gap)
    return _merge_intervals(
        _merge_intervals(buckets, day, gap), F.when(is_inside_day, day), gap
    )


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def _merge_intervals(
    intervals: DataFrame, partition_key: Column, gap: timedelta
) -> DataFrame:
    window = Window.partitionBy("visitor_id", "part").orderBy("started_at")
    with_session_ids = (
        intervals.withColumn("part", partition_key)
        .withColumn(
            "is_break",
            _micros_between(F.lag("ended_at").over(window), "started_at")
            > to_microseconds(gap),
        )
        .withColumn("session", F.count_if("is_break").over(window))
    )
    return merged(with_session_ids, "visitor_id", "part", "session").drop(
        "part", "session"
    )
