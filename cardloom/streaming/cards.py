"""Streaming jobs that consume final cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from cardloom.operators.hits import expand_results_to_terms
from cardloom.operators.matching import prepare_searches
from cardloom.operators.snapshots import filter_cards_with_id
from cardloom.plans.loading import create_scratch_lake
from cardloom.schemas import (
    CARD_DETAILS,
    CARD_FIELDS,
    CARD_KEY,
    FINAL_CARD,
    SEARCHED_FIELDS,
    make_struct,
)
from cardloom.sources.tables import read_table
from cardloom.storage.collection import assign_doc_ids
from cardloom.storage.lake import Lake
from cardloom.storage.versioned import VersionedTable
from cardloom.storage.workspace import materialize
from cardloom.streaming.job import StreamJob


class ExportStream(StreamJob):
    """Keeps the collection at the latest run date: newer dates overwrite, the same date appends, older are ignored."""

    name = "export"
    source = "final_cards"

    def store(self, batch: DataFrame, batch_id: int) -> None:
        collection = self.lake.collection
        latest_day = batch.agg(F.max("run_date")).first()[0]
        if latest_day is None or collection.notes.get("batch_id") == batch_id:
            return
        published_day = collection.published_day()
        cards = batch.filter(F.col("run_date") == latest_day).withColumnRenamed(
            "run_date", "last_seen"
        )
        if published_day is None or latest_day > published_day:
            collection.publish(cards, latest_day, batch_id=batch_id)
        elif latest_day == published_day:
            collection.append(
                assign_doc_ids(cards, collection.highest_id()), batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.lake.collection.read().select(
            F.col("last_seen").alias("run_date"), *CARD_FIELDS
        )


class LatestCardsStream(StreamJob):
    """Maintains the latest record for every card ever seen, with its `first_seen` and `last_seen` dates."""

    name = "latest"
    source = "final_cards"
    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = StructType(
            [*FINAL_CARD, *make_struct(first_seen=DateType(), last_seen=DateType())]
        )
        self.cards = VersionedTable(self.root / "cards", schema, CARD_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_record = F.min(F.struct(-F.unix_date("run_date"), *CARD_DETAILS))
        return (
            filter_cards_with_id(stream)
            .groupBy(*CARD_KEY)
            .agg(
                *(latest_record[field].alias(field) for field in CARD_DETAILS),
                F.min("run_date").alias("first_seen"),
                F.max("run_date").alias("last_seen"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.cards.upsert(batch)

    def result(self) -> DataFrame:
        return self.cards.read()


class AlertStream(StreamJob):
    """Records one alert per search term and matching incoming card, excluding matches already in the collection."""

    name = "alerts"
    source = "final_cards"

    def __init__(self, lake: Lake, terms: DataFrame):
        super().__init__(lake)
        self.terms = terms
        self.searches = prepare_searches(terms)
        existing_matches = self.searches.matches(
            filter_cards_with_id(lake.collection.read())
        )
        self.found = materialize(
            existing_matches.select("pattern_id", *CARD_KEY).distinct()
        )
        schema = "term_id bigint, multiverseid string, name string, first_date date"
        self.alerts = VersionedTable(
            self.root / "alerts", schema, ["term_id", *CARD_KEY]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_cards_with_id(stream).select(
            "multiverseid", *SEARCHED_FIELDS, F.col("run_date").alias("first_date")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Cards rarely change between the days in a batch, so deduplicate to search each distinct version only once.
        first_date = F.min("first_date").alias("first_date")
        distinct_cards = batch.groupBy("multiverseid", *SEARCHED_FIELDS).agg(first_date)
        matches = (
            self.searches.matches(distinct_cards)
            .groupBy(*self.found.columns)
            .agg(first_date)
        )
        candidate_alerts = expand_results_to_terms(
            self.searches,
            self.terms,
            matches.join(self.found, self.found.columns, "left_anti"),
        )
        joined_alerts = candidate_alerts.join(
            self.alerts.read().withColumnRenamed("first_date", "held"),
            self.alerts.key,
            "left",
        )
        self.alerts.upsert(
            joined_alerts.filter(
                F.col("held").isNull() | (F.col("first_date") < F.col("held"))
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_export_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all final cards into the collection and return its contents."""
    return ExportStream(create_scratch_lake(spark, data_dir)).catch_up(data_dir)


def stream_latest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all final cards and return the latest record for each card."""
    return LatestCardsStream(create_scratch_lake(spark, data_dir)).catch_up(data_dir)


def stream_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all final cards and return the new matches for each saved search."""
    lake = create_scratch_lake(spark, data_dir, "served_cards")
    return AlertStream(lake, read_table(spark, data_dir, "search_terms")).catch_up(
        data_dir
    )
