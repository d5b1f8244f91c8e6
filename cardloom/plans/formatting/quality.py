"""Data quality checks for missing values, invalid cards and duplicates caused by pagination."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from cardloom.functions.text import fingerprint, first_capture
from cardloom.operators.ranking import first_per_group
from cardloom.operators.reshape import (
    fill_null_strings,
    explode_records,
    select_nested_fields,
)
from cardloom.schemas import (
    CARD_DETAILS,
    CARD_FIELDS,
    CARD_KEY,
    CRAWL_KEY,
    PAGE_KEY,
    SOURCE_CARD,
)
from cardloom.sources.tables import read_table


def compute_fill_rates(pages: DataFrame) -> DataFrame:
    """Compute the null count, empty count and fill rate (share of populated values) per day and card field."""
    field_counts = [
        F.struct(
            F.lit(field.name).alias("field_name"),
            F.count("*").alias("n_cards"),
            F.count_if(F.col(field.name).isNull()).alias("n_null"),
            F.count_if(_is_empty(field)).alias("n_empty"),
        )
        for field in SOURCE_CARD
    ]
    daily_counts = (
        explode_records(pages)
        .groupBy("run_date")
        .agg(F.array(*field_counts).alias("fields"))
    )
    n_filled = F.col("n_cards") - F.col("n_null") - F.col("n_empty")
    return daily_counts.select("run_date", F.inline("fields")).withColumn(
        "fill_rate", n_filled / F.col("n_cards")
    )


def count_card_problems(cards: DataFrame) -> DataFrame:
    """Count the rows that fail each validation rule, per day and card."""
    card_id = F.col("multiverseid")
    image_url = F.col("imageurl")
    image_card_id = first_capture(image_url, "[?&]multiverseid=([^&]*)")
    rules = {
        "no_name": F.col("name") == "",
        "no_id": card_id == "",
        "bad_id": card_id.rlike("[^0-9]"),
        "no_image": image_url == "",
        "wrong_image": (image_url != "") & ~image_card_id.eqNullSafe(card_id),
    }
    failed_rules = F.explode(
        F.array(
            *(
                F.when(is_violated, rule_name)
                for rule_name, is_violated in rules.items()
            )
        )
    )
    violations = cards.select(
        "run_date", *CARD_KEY, failed_rules.alias("problem")
    ).dropna(subset="problem")
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("n_rows"))


def find_overlapping_cards(pages: DataFrame) -> DataFrame:
    """Find cards that appear under multiple page numbers within a crawl, ignoring cards without an id."""
    cards = fill_null_strings(
        explode_records(
            pages.select(*PAGE_KEY, select_nested_fields("cards", CARD_KEY))
        )
    )
    return (
        cards.filter(F.col("multiverseid") != "")
        .groupBy(*CRAWL_KEY, *CARD_KEY)
        .agg(
            F.count_distinct("page_no").alias("n_pages"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.count("*").alias("n_copies"),
        )
        .filter(F.col("n_pages") > 1)
    )


def dedupe_cards_with_counts(cards: DataFrame) -> DataFrame:
    """Deduplicate cards per day, keeping the first row in sort order and counting copies and distinct variants.

    Rows without an id can't be identified as the same card, so only exact duplicates among them are merged.
    Variants are counted by hash so that the detail columns are shuffled only once.
    """
    details_hash = fingerprint(*CARD_DETAILS)
    keys = [*CARD_KEY, "run_date", "stand_in_id"]
    keyed_cards = cards.withColumn(
        "stand_in_id",
        F.when(F.col("multiverseid") == "", details_hash).otherwise(F.lit(b"")),
    )
    variants = keyed_cards.groupBy(*keys, details_hash).count()
    counts = variants.groupBy(*keys).agg(
        F.sum("count").alias("n_copies"), F.count("*").alias("n_variants")
    )
    deduped_cards = first_per_group(keyed_cards, keys, CARD_DETAILS)
    return deduped_cards.join(counts, keys).select(
        "run_date", *CARD_FIELDS, "n_copies", "n_variants"
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and empty raw values per day and field, before formatting makes them indistinguishable."""
    return compute_fill_rates(read_table(spark, data_dir, "raw_pages"))


def validate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards in the final layer that lack a name, a numeric id or an image URL matching their id."""
    return count_card_problems(read_table(spark, data_dir, "final_cards"))


def page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards on multiple pages of a crawl, which indicate that pagination shifted during the download."""
    return find_overlapping_cards(read_table(spark, data_dir, "raw_pages"))


def dedupe_final_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the final layer to one row per day and card."""
    return dedupe_cards_with_counts(read_table(spark, data_dir, "final_cards"))


def _is_empty(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return F.array_size(field.name) == 0
    return (
        F.col(field.name) == ""
        if isinstance(field.dataType, StringType)
        else F.lit(False)
    )
