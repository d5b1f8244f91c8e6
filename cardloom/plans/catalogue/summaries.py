"""Catalogue aggregations by name, artist and subtype."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import list_entries, null_if_empty
from cardloom.operators.calendar import latest_run_date
from cardloom.schemas import CARD_FIELDS
from cardloom.sources.tables import read_table


def summarize_printings(cards: DataFrame) -> DataFrame:
    """Count distinct printings, artists and texts per name, and select the printing with the highest numeric id."""
    numeric_id = F.when(
        F.col("multiverseid").rlike(r"\A[0-9]{1,18}\z"),
        F.col("multiverseid").try_cast("bigint"),
    )
    latest_printing = F.min(
        F.when(numeric_id.isNotNull(), F.struct(-numeric_id, "multiverseid", "text"))
    )
    return (
        cards.filter(F.col("name") != "")
        .select(*CARD_FIELDS)
        .distinct()
        .groupBy("name")
        .agg(
            F.count("*").alias("n_printings"),
            F.count_distinct(null_if_empty("artist")).alias("n_artists"),
            F.count_distinct(null_if_empty("text")).alias("n_texts"),
            latest_printing["multiverseid"].alias("newest_id"),
            latest_printing["text"].alias("newest_text"),
        )
    )


def artists(cards: DataFrame) -> DataFrame:
    """Return each artist's most frequent spelling, card counts and date range, normalizing case and spacing."""
    date_range = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    artist_key = F.trim(F.regexp_replace(F.lower("artist"), " +", " "))
    artist_cards = (
        cards.groupBy("artist", "name", "multiverseid")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
        )
        .withColumn("artist_key", artist_key)
    )
    # The grouping sets yield one row per artist and distinct spelling, name or id, with the other two columns null.
    distinct_cols = ("artist", "name", "multiverseid")
    grouped = artist_cards.groupingSets(
        [("artist_key", column) for column in distinct_cols],
        "artist_key",
        *distinct_cols,
    )
    spelling_sort_key = F.when(
        F.col("artist").isNotNull(), F.struct(-F.col("n_rows"), "artist")
    )
    return (
        grouped.agg(F.sum("n_rows").alias("n_rows"), *date_range)
        .filter(F.col("artist_key") != "")
        .groupBy("artist_key")
        .agg(
            F.min(spelling_sort_key)["artist"].alias("artist"),
            F.count("artist").alias("n_spellings"),
            F.count(null_if_empty("name")).alias("n_names"),
            F.count(null_if_empty("multiverseid")).alias("n_ids"),
            *date_range,
        )
    )


def count_subtypes_by_day(cards: DataFrame) -> DataFrame:
    """Return the row count, distinct name count and share of the day's rows for each day and subtype."""
    daily_totals = cards.groupBy("run_date").agg(F.count("*").alias("day_size"))
    return (
        cards.select(
            "run_date", "name", F.explode(list_entries("subtypes")).alias("subtype")
        )
        .groupBy("run_date", "subtype")
        .agg(
            F.count("*").alias("n_cards"),
            F.count_distinct(null_if_empty("name")).alias("n_names"),
        )
        # Safe to broadcast: at most one row per calendar day.
        .join(F.broadcast(daily_totals), "run_date")
        .withColumn("day_share", F.col("n_cards") / F.col("day_size"))
        .drop("day_size")
    )


def printings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest snapshot in the final layer with one row per card name."""
    cards = read_table(spark, data_dir, "final_cards")
    return summarize_printings(
        cards.filter(F.col("run_date") == latest_run_date(cards))
    )


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's cards across all days in the final layer."""
    return artists(read_table(spark, data_dir, "final_cards"))


def subtype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards and distinct names per day and subtype."""
    return count_subtypes_by_day(read_table(spark, data_dir, "final_cards"))
