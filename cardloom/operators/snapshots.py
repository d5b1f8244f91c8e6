"""Deduplicate daily card snapshots that contain duplicate and conflicting rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardloom.operators.calendar import explode_day_ranges, collapse_to_day_ranges
from cardloom.operators.joins import prefilter_by_bitmap
from cardloom.operators.ranking import first_per_group
from cardloom.schemas import CARD_DETAILS, CARD_KEY
from cardloom.storage.workspace import materialize

# Prefiltering duplicates costs an extra scan and a bitmap, which only pays off when few cards are duplicated.
MAX_DUPLICATE_RATIO = 0.2


def filter_cards_with_id(cards: DataFrame) -> DataFrame:
    """Keep the rows that have an id; the others can't be tracked across days."""
    return cards.filter(F.col("multiverseid") != "")


def dedupe_daily_cards(cards: DataFrame) -> DataFrame:
    """Return one row per card and day, resolving conflicts deterministically by keeping the row that sorts first."""
    return first_per_group(
        filter_cards_with_id(cards), [*CARD_KEY, "run_date"], CARD_DETAILS
    )


def dedupe_daily_cards_low_shuffle(cards: DataFrame) -> DataFrame:
    """Return the same rows as `dedupe_daily_cards`, without shuffling unique rows when duplicates are rare.

    Only a hash of card and day is shuffled for counting. False positives go through normal deduplication,
    so neither hash collisions nor a saturated bitmap change the result.
    """
    hashed_cards = filter_cards_with_id(cards).withColumn(
        "_card_day", F.xxhash64(*CARD_KEY, "run_date")
    )
    is_duplicate = F.col("count") > 1
    observation = Observation()
    metrics = F.count("*").alias("cards"), F.count_if(is_duplicate).alias("repeated")
    duplicate_keys = materialize(
        hashed_cards.groupBy("_card_day")
        .count()
        .observe(observation, *metrics)
        .filter(is_duplicate)
    )
    if observation.get["repeated"] > MAX_DUPLICATE_RATIO * observation.get["cards"]:
        return dedupe_daily_cards(cards)
    unique_cards = prefilter_by_bitmap(
        hashed_cards, duplicate_keys, "_card_day", "left_anti"
    )
    return unique_cards.unionByName(
        dedupe_daily_cards(
            prefilter_by_bitmap(hashed_cards, duplicate_keys, "_card_day")
        )
    ).drop("_card_day")


def dedupe_daily_cards_partitioned(cards: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the `dedupe_daily_cards` rows for `days`, partitioned by card so per-card windows need no shuffle.

    Cards rarely change, so the only full shuffle collapses each card version into date ranges, and later stages shuffle
    just those. Among versions with the same range, only the one that sorts first is kept, bounding the rows per card.
    """
    date_ranges = collapse_to_day_ranges(
        filter_cards_with_id(cards), days, [*CARD_KEY, *CARD_DETAILS]
    )
    deduped_ranges = first_per_group(
        date_ranges, [*CARD_KEY, "first_day", "last_day"], CARD_DETAILS
    )
    return dedupe_daily_cards(
        explode_day_ranges(deduped_ranges.repartition(*CARD_KEY), days)
    )


def get_latest_cards(cards: DataFrame) -> DataFrame:
    """Return the latest row for each card, resolving conflicts as in `dedupe_daily_cards`."""
    return first_per_group(
        filter_cards_with_id(cards), CARD_KEY, [F.desc("run_date"), *CARD_DETAILS]
    )
