"""Run a single search against the served collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.patterns import escaped, search_pattern
from cardloom.operators.matching import is_match
from cardloom.operators.reshape import select_display_columns
from cardloom.schemas import CARD_FIELDS, HITS_PER_SEARCH
from cardloom.sources.tables import read_table


def search(
    documents: DataFrame,
    text: str | None,
    limit: int = HITS_PER_SEARCH,
    literal: bool = False,
) -> DataFrame:
    """Return the first `limit` case-insensitive matches on name, text or artist, numbered by `hit_no`.

    `text` is a regular expression unless `literal` is set. Missing or malformed text raises an error before any
    data is read. The search runs in a single scan, with each task emitting only its local top hits.
    """
    pattern = search_pattern(escaped(text) if literal and text else text)
    top_hits = documents.filter(is_match(pattern)).orderBy("doc_id").limit(limit)
    hit_list = top_hits.agg(
        F.sort_array(F.collect_list(F.struct("doc_id", *CARD_FIELDS))).alias("hits")
    )
    return hit_list.select(F.posexplode("hits").alias("at", "hit")).select(
        (F.col("at") + 1).alias("hit_no"), "hit.*"
    )


def search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 served cards matching a regex with alternation and a non-ASCII character."""
    return search(read_table(spark, data_dir, "served_cards"), "ember|ælv")


def landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default results shown for an empty search."""
    return select_display_columns(
        search(read_table(spark, data_dir, "served_cards"), "")
    )
