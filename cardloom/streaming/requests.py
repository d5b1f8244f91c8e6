"""Streaming jobs for search requests."""

from abc import abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.dates import to_microseconds, time_bucket_start
from cardloom.operators.hits import with_request_hits
from cardloom.operators.joins import lookup_join
from cardloom.operators.matching import prepare_searches
from cardloom.operators.requests import deduplicate_requests
from cardloom.operators.sessions import aggregate_activity_buckets, merged, sessionize
from cardloom.plans.loading import create_scratch_lake
from cardloom.storage.lake import Lake
from cardloom.storage.versioned import VersionedTable
from cardloom.storage.workspace import materialize, materialize_with_metrics
from cardloom.streaming.job import StreamJob

VISIT_GAP = timedelta(minutes=30)


class RequestStream(StreamJob):
    """Base job that processes each request exactly once, regardless of duplicate or late delivery.

    Processed ids are stored in a table partitioned by request day rather than in Spark's state store. Duplicates
    share the original's day, so a batch reads only the partitions for its own days. New requests are transformed by
    `digest` and appended to the `digests` table.
    """

    source = "search_requests"
    columns: ClassVar[tuple[str, ...]]
    digest_schema: ClassVar[str]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.seen = VersionedTable(
            self.root / "seen", "request_id bigint, day bigint", divided_by=["day"]
        )
        self.digests = VersionedTable(self.root / "digests", self.digest_schema)

    @abstractmethod
    def digest(self, requests_df: DataFrame) -> DataFrame:
        """Return the rows to store for requests not seen in any earlier batch."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.seen.notes.get("batch_id") == batch_id:
            return
        dated_df = batch_df.withColumn(
            "day",
            F.floor(F.unix_micros("requested_at") / to_microseconds(timedelta(days=1))),
        )
        deduplicated_df = deduplicate_requests(dated_df, "day", *self.columns)
        new_requests_df, metrics = materialize_with_metrics(
            deduplicated_df, self.lake.spark, days=F.collect_set("day")
        )
        if self.seen.version().base:
            seen_df = self.seen.read().filter(F.col("day").isin(metrics["days"]))
            new_requests_df = materialize(
                new_requests_df.join(seen_df, "request_id", "left_anti")
            )
        # Commit the ids last so that a replayed batch identifies the same requests as new.
        if self.digests.notes.get("batch_id") != batch_id:
            self.digests.append(self.digest(new_requests_df), batch_id=batch_id)
        self.seen.append(new_requests_df, batch_id=batch_id)


class AnswerStream(RequestStream):
    """Runs incoming search requests against the collection.

    Results are cached by search text until the collection version changes. All cache misses in a batch share one
    document scan, which is skipped if there are none.
    """

    name = "answers"
    columns = ("search_text",)
    digest_schema = "request_id bigint, refused boolean, doc_ids array<bigint>"

    def digest(self, requests_df: DataFrame) -> DataFrame:
        answered_df = lookup_join(
            requests_df, self._answers_by_text(requests_df), ["search_text"]
        )
        return answered_df.withColumn("refused", F.col("doc_ids").isNull())

    def result(self) -> DataFrame:
        return self.digests.read()

    def _answers_by_text(self, requests_df: DataFrame) -> DataFrame:
        served_version = self.lake.collection.version()
        cache = VersionedTable(
            self.root / "known", "search_text string, doc_ids array<bigint>"
        )
        is_current = cache.notes.get("served") == served_version.number
        texts_df = requests_df.select("search_text").distinct()
        searches = prepare_searches(
            texts_df.join(cache.read(), "search_text", "left_anti")
            if is_current
            else texts_df
        )
        if searches.n_patterns:
            answers_df = with_request_hits(
                searches,
                searches.texts.select("search_text"),
                self.lake.collection.read(served_version),
            )
            (cache.append if is_current else cache.replace)(
                answers_df, served=served_version.number
            )
        return cache.read()


class TrafficStream(RequestStream):
    """Aggregates request volume and latency per UTC hour.

    Each batch appends partial aggregates per hour and visitor. This gives exact distinct visitor counts without
    collecting all of a busy hour's visitors into a single row.
    """

    name = "traffic"
    columns = ("visitor_id", "requested_at", "search_text", "latency_ms")
    digest_schema = "hour_start timestamp, visitor_id bigint, n_requests bigint, n_empty bigint, n_timed bigint, latency_ms bigint"

    def digest(self, requests_df: DataFrame) -> DataFrame:
        hour_start = time_bucket_start(F.col("requested_at"), timedelta(hours=1)).alias(
            "hour_start"
        )
        return requests_df.groupBy(hour_start, "visitor_id").agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("search_text") == "").alias("n_empty"),
            F.count("latency_ms").alias("n_timed"),
            F.sum("latency_ms").alias("latency_ms"),
        )

    def result(self) -> DataFrame:
        return (
            self.digests.read()
            .groupBy("hour_start")
            .agg(
                F.sum("n_requests").alias("n_requests"),
                F.sum("n_empty").alias("n_empty"),
                F.count_distinct("visitor_id").alias("n_visitors"),
                F.try_divide(F.sum("latency_ms"), F.sum("n_timed")).alias(
                    "mean_latency_ms"
                ),
            )
        )


class VisitStream(RequestStream):
    """Sessionizes each visitor's requests into visits using a 30-minute inactivity gap.

    Each batch appends a summary per visitor and 30-minute bucket, and buckets are merged into visits on read.
    A late request therefore adds just one stored row, even when it merges two visits.
    """

    name = "visits"
    columns = ("visitor_id", "requested_at", "search_text")
    digest_schema = (
        "visitor_id bigint, slot timestamp, started_at timestamp, ended_at timestamp, n_requests bigint, "
        "last struct<requested_at: timestamp, request_id: bigint, search_text: string>"
    )

    def digest(self, requests_df: DataFrame) -> DataFrame:
        return aggregate_activity_buckets(
            requests_df, VISIT_GAP, may_be_last=F.col("search_text") != ""
        )

    def result(self) -> DataFrame:
        visits_df = sessionize(
            merged(self.digests.read(), "visitor_id", "slot"), VISIT_GAP
        )
        return visits_df.withColumn("last_text", F.col("last.search_text")).drop("last")


def stream_search_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each streamed request exactly once from the served collection."""
    return AnswerStream(create_scratch_lake(spark, data_dir, "served_cards")).catch_up(
        data_dir
    )


def stream_search_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly search request counts, distinct visitor counts and mean latency."""
    return TrafficStream(create_scratch_lake(spark, data_dir)).catch_up(data_dir)


def stream_search_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream into visits, including those still open."""
    return VisitStream(create_scratch_lake(spark, data_dir)).catch_up(data_dir)
