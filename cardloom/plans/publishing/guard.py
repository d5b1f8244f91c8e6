"""Skip publishing snapshots whose drop in row count indicates an incomplete download."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.calendar import count_rows_per_day
from cardloom.operators.joins import create_small_df
from cardloom.plans.loading import create_scratch_lake
from cardloom.sources.tables import read_table
from cardloom.storage.collection import Collection

_DECISION_SCHEMA = "run_date date, n_cards bigint, n_before bigint, published boolean, n_after bigint, serving_date date"


class PublishDecision(NamedTuple):
    """One day's size check result: its row count, the collection size before and after, and the date then served."""

    run_date: date
    n_cards: int
    n_before: int
    published: bool
    n_after: int
    serving_date: date | None


def publish_days_with_size_check(
    collection: Collection, cards: DataFrame, min_percent: int = 90
) -> list[PublishDecision]:
    """Check snapshots in date order, accepting each that has at least `min_percent` of the previously served rows.

    Each accepted snapshot fully replaces the previous one, so only the last needs to be written.
    """
    decisions = []
    n_served = collection.read().count()
    serving_date = None
    for run_date, n_cards in count_rows_per_day(cards).items():
        n_before = n_served
        passes_check = 100 * n_cards >= min_percent * n_served
        if passes_check:
            n_served, serving_date = n_cards, run_date
        decisions.append(
            PublishDecision(
                run_date, n_cards, n_before, passes_check, n_served, serving_date
            )
        )
    if serving_date:
        collection.publish(
            cards.filter(F.col("run_date") == serving_date), serving_date
        )
    return decisions


def publish_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish final snapshots with at least 90% of the collection's row count, and return each day's decision."""
    collection = create_scratch_lake(spark, data_dir, "served_cards").collection
    decisions = publish_days_with_size_check(
        collection, read_table(spark, data_dir, "final_cards")
    )
    return create_small_df(spark, decisions, _DECISION_SCHEMA)
