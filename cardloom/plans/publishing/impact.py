"""Measure how an export would change search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.calendar import latest_run_date
from cardloom.operators.matching import prepare_searches
from cardloom.operators.reshape import fill_null_strings
from cardloom.schemas import CARD_KEY, SEARCHED_FIELDS
from cardloom.sources.tables import read_table


def diff_search_results(
    terms: DataFrame, documents: DataFrame, cards: DataFrame
) -> DataFrame:
    """Count the cards each term matches in both inputs, only in `cards`, and only in `documents`.

    Cards are keyed by id and name, with nulls treated as '', so duplicates and new `doc_id`s don't affect the counts.
    """
    searches = prepare_searches(terms)
    fields = ["multiverseid", *SEARCHED_FIELDS]
    before, after = F.col("before"), F.col("after")
    combined = documents.select(*fields, F.lit(True).alias("before")).union(
        cards.select(*fields, F.lit(False))
    )
    change_conditions = {
        "n_kept": before & after,
        "n_gained": ~before,
        "n_lost": ~after,
    }
    presence_flags = F.bool_or(before).alias("before"), F.bool_or(after).alias("after")
    # Most cards are identical in both inputs, so deduplicate to search them only once.
    deduplicated = (
        combined.withColumn("after", ~before).groupBy(*fields).agg(*presence_flags)
    )
    counts = (
        fill_null_strings(searches.matches(deduplicated), CARD_KEY)
        .groupBy("pattern_id", *CARD_KEY)
        .agg(*presence_flags)
        .groupBy("pattern_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )
    return (
        searches.attach(searches.identify(terms), counts)
        .select("term_id", *change_conditions)
        .na.fill(0)
    )


def publish_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards each saved search would keep, gain and lose if the latest final snapshot were exported."""
    terms = read_table(spark, data_dir, "search_terms")
    documents = read_table(spark, data_dir, "served_cards")
    cards = read_table(spark, data_dir, "final_cards")
    return diff_search_results(
        terms, documents, cards.filter(F.col("run_date") == latest_run_date(cards))
    )
