"""Streaming jobs for API responses and raw pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from cardloom.functions.headers import header_number
from cardloom.functions.payloads import parse_typed_cards
from cardloom.operators.calendar import run_dates
from cardloom.operators.crawls import get_latest_attempts
from cardloom.operators.joins import lookup_join
from cardloom.operators.reshape import flatten_cards
from cardloom.plans.loading import create_scratch_lake
from cardloom.schemas import API_RESPONSES, CRAWL_KEY, PROJECTED_CARD, PAGE_KEY
from cardloom.storage.lake import Lake
from cardloom.storage.versioned import VersionedTable
from cardloom.streaming.job import BatchLog, StreamJob


class FormatStream(StreamJob):
    """Appends cards from new raw-layer files to the matching date partition of the final layer."""

    name = "format"
    source = "raw_pages"

    def arrivals(self, data_dir: str) -> DataFrame:
        return self.lake.raw.arriving_pages()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return flatten_cards(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.final.append(batch_df, staging=self.root / "staging" / str(batch_id))

    def result(self) -> DataFrame:
        return self.lake.final.cards()


class IngestStream(StreamJob):
    """Upserts the cards from each page's latest valid response and quarantines invalid responses.

    Each page is stored as a single row, so replacing it with a shorter page leaves no stale cards.
    """

    name = "ingest"
    source = "api_responses"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        page_fields = [
            *(API_RESPONSES[name] for name in (*PAGE_KEY, "response_id")),
            StructField("cards", ArrayType(PROJECTED_CARD)),
        ]
        self.pages = VersionedTable(
            self.root / "pages", StructType(page_fields), PAGE_KEY
        )
        self.quarantine = BatchLog(self.root / "quarantine", API_RESPONSES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = stream_df.withColumn(
            "cards", parse_typed_cards(F.col("payload"), PROJECTED_CARD)
        )
        return parsed_df.withColumn(
            "payload", F.when(F.col("cards").isNull(), F.col("payload"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._as_table(batch_df)
        self.quarantine.write(batch_df.filter(F.col("cards").isNull()), batch_id)
        incoming_df = get_latest_attempts(
            batch_df.dropna(subset="cards").select(self.pages.schema.names)
        )
        existing_df = self.pages.read().filter(
            F.col("run_date").isin(run_dates(batch_df))
        )
        joined_df = incoming_df.join(
            existing_df.select(*PAGE_KEY, F.col("response_id").alias("held_id")),
            list(PAGE_KEY),
            "left",
        )
        self.pages.upsert(
            joined_df.filter(
                F.col("held_id").isNull() | (F.col("held_id") < F.col("response_id"))
            )
        )

    def result(self) -> DataFrame:
        return flatten_cards(self.pages.read(), carry=[*PAGE_KEY, "card_no"])


class CrawlProgressStream(StreamJob):
    """Maintains one progress row per crawl. Streaming state holds per-page metrics to avoid double-counting retries."""

    name = "progress"
    source = "api_responses"
    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        crawl_key_ddl = "run_date date, feed_id bigint"
        metrics_ddl = "n_retries bigint, cards_fetched bigint, declared_total bigint, last_fetched_at timestamp"
        self.pages = VersionedTable(
            self.root / "pages",
            f"{crawl_key_ddl}, page_no int, {metrics_ddl}",
            PAGE_KEY,
        )
        self.crawls = VersionedTable(
            self.root / "crawls",
            f"{crawl_key_ddl}, n_pages bigint, {metrics_ddl}",
            CRAWL_KEY,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(*PAGE_KEY).agg(
            (F.count("*") - 1).alias("n_retries"),
            F.max_by(header_number("count_header"), "response_id").alias(
                "cards_fetched"
            ),
            F.max_by(header_number("total_header"), "response_id").alias(
                "declared_total"
            ),
            F.max("fetched_at").alias("last_fetched_at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._as_table(batch_df)
        self.pages.upsert(batch_df)
        pages_df = self.pages.read().filter(F.col("run_date").isin(run_dates(batch_df)))
        affected_pages_df = lookup_join(
            pages_df, batch_df.select(*CRAWL_KEY).distinct(), CRAWL_KEY, "left_semi"
        )
        page_with_total = F.when(F.col("declared_total").isNotNull(), F.col("page_no"))
        self.crawls.upsert(
            affected_pages_df.groupBy(*CRAWL_KEY).agg(
                F.count("*").alias("n_pages"),
                F.sum("n_retries").alias("n_retries"),
                F.zeroifnull(F.sum("cards_fetched")).alias("cards_fetched"),
                F.max_by("declared_total", page_with_total).alias("declared_total"),
                F.max("last_fetched_at").alias("last_fetched_at"),
            )
        )

    def result(self) -> DataFrame:
        return self.crawls.read()


def stream_format_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format raw-layer files as they arrive and return the final layer."""
    return FormatStream(create_scratch_lake(spark, data_dir, "raw_pages")).catch_up(
        data_dir
    )


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build final cards directly from the response stream. A retried page replaces its earlier cards."""
    return IngestStream(create_scratch_lake(spark, data_dir)).catch_up(data_dir)


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running page, retry and card counts for each crawl in the response stream."""
    return CrawlProgressStream(create_scratch_lake(spark, data_dir)).catch_up(data_dir)
