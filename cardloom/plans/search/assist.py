"""Prefix autocomplete and spelling correction for search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import words
from cardloom.operators.nearest import find_substring_matches, find_similar_words
from cardloom.operators.ranking import first_per_group, top_per_group
from cardloom.operators.requests import count_requests_per_text
from cardloom.schemas import SEARCHED_FIELDS
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize

MAX_PREFIX_LENGTH = 10
MAX_COMPLETIONS = 5
MIN_TYPO_LENGTH = 5


def build_completions(documents: DataFrame) -> DataFrame:
    """Return the top card names by document count for each lowercase name prefix."""
    name_counts = (
        documents.filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.count("*").alias("n_docs"))
    )
    prefix_lengths = F.sequence(
        F.lit(1), F.least(F.length("lowered"), F.lit(MAX_PREFIX_LENGTH))
    )
    prefixes = (
        name_counts.withColumn("lowered", F.lower("name"))
        .withColumn("length", F.explode(prefix_lengths))
        .select(F.left("lowered", "length").alias("typed"), "name", "n_docs")
    )
    completions = top_per_group(
        prefixes, ["typed"], [F.desc("n_docs"), "name"], MAX_COMPLETIONS, "offer_no"
    )
    return completions.select("typed", "offer_no", "name", "n_docs")


def suggest_corrections(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Suggest the closest catalogue word within edit distance 2 for each single-word query with no substring match.

    Ties are broken by highest document frequency.
    """
    distinct_words = F.array_distinct(
        words(F.lower(F.concat_ws(" ", *SEARCHED_FIELDS)))
    )
    tokens = documents.select(F.explode(distinct_words).alias("word"))
    dictionary = materialize(tokens.groupBy("word").agg(F.count("*").alias("n_docs")))

    normalized = requests.withColumn("search_text", F.lower("search_text"))
    single_word_requests = normalized.filter(
        F.col("search_text").rlike(rf"\A\p{{L}}{{{MIN_TYPO_LENGTH},}}+\z")
    )
    queries = materialize(
        count_requests_per_text(single_word_requests).withColumnRenamed(
            "search_text", "typed"
        )
    )
    typos = queries.join(
        find_substring_matches(queries, dictionary, MIN_TYPO_LENGTH),
        "typed",
        "left_anti",
    )

    nearest = first_per_group(
        find_similar_words(typos, dictionary),
        ["typed"],
        ["distance", F.desc("n_docs"), "word"],
    )
    suggestions = nearest.withColumnsRenamed({"typed": "typo", "word": "suggestion"})
    return suggestions.select("typo", "suggestion", "distance", "n_docs", "n_requests")


def name_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five card name completions for each prefix of up to ten characters."""
    return build_completions(read_table(spark, data_dir, "served_cards"))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue word for each misspelled query."""
    return suggest_corrections(
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "served_cards"),
    )
