"""Evaluate saved searches across all stored days."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.operators.calendar import run_dates
from cardloom.operators.joins import lookup_join
from cardloom.operators.matching import Searches, prepare_searches
from cardloom.schemas import SEARCHED_FIELDS
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize_with_metrics

_DAYS_PER_SPAN = 16


def count_daily_hits(terms: DataFrame, cards: DataFrame) -> DataFrame:
    """Count matching rows per term and day, with the change from the previous stored day."""
    searches = prepare_searches(terms)
    days = run_dates(cards)
    hit_counts = _count_hits_per_pattern(searches, cards, min(days, default=None))
    term_days = searches.identify(terms).withColumn(
        "run_date", F.explode(F.lit(days).cast("array<date>"))
    )
    daily_hits = lookup_join(term_days, hit_counts, ["pattern_id", "run_date"]).na.fill(
        {"n_hits": 0}
    )
    hit_change = F.col("n_hits") - F.lag("n_hits").over(
        Window.partitionBy("term_id").orderBy("run_date")
    )
    return daily_hits.select(
        "term_id", "run_date", "n_hits", hit_change.alias("hit_change")
    )


def estimate_hit_shares(
    terms: DataFrame,
    cards: DataFrame,
    tolerance: float = 0.02,
    failure_probability: float = 1e-9,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of rows matching each term from a uniform sample.

    By Hoeffding's inequality, an estimate's error exceeds `tolerance` with probability below `failure_probability`.
    The required sample size, about 27,000 rows by default, is independent of the archive size.
    """
    n_rows = cards.count()
    sample_size = math.log(2 / failure_probability) / (2 * tolerance**2)
    sample, metrics = materialize_with_metrics(
        cards.select(*SEARCHED_FIELDS)
        .sample(min(1.0, sample_size / max(n_rows, 1)), seed)
        .hint("rebalance")
    )
    searches = prepare_searches(terms)
    hit_counts = searches.matches(sample).groupBy("pattern_id").count()
    hit_share = F.zeroifnull("count") / max(metrics["rows"], 1)
    term_counts = searches.attach(searches.identify(terms), hit_counts)
    return term_counts.select(
        "term_id",
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        hit_share.alias("est_share"),
    )


def search_hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hit counts and their changes for each saved search over the final layer."""
    return count_daily_hits(
        read_table(spark, data_dir, "search_terms"),
        read_table(spark, data_dir, "final_cards"),
    )


def approx_hit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of final-layer rows matching each saved search."""
    return estimate_hit_shares(
        read_table(spark, data_dir, "search_terms"),
        read_table(spark, data_dir, "final_cards"),
    )


def _count_hits_per_pattern(
    searches: Searches, cards: DataFrame, first_day: date | None
) -> DataFrame:
    """Return `n_hits` per `pattern_id` and `run_date`.

    Most cards are unchanged from day to day, so rows are deduplicated on the searched fields within each span
    of days. Each distinct text is matched once per span and carries a row count for each day in it.
    """
    day_offset = F.datediff("run_date", F.lit(first_day)) % _DAYS_PER_SPAN
    count_cols = [f"day_{i}" for i in range(_DAYS_PER_SPAN)]
    distinct_texts = (
        cards.withColumn("offset", day_offset)
        .groupBy(*SEARCHED_FIELDS, F.date_sub("run_date", "offset").alias("span"))
        .agg(
            *(
                F.count_if(F.col("offset") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
    )
    return (
        searches.matches(distinct_texts)
        .groupBy("pattern_id", "span")
        .agg(F.array(*map(F.sum, count_cols)).alias("counts"))
        .select("pattern_id", "span", F.posexplode("counts").alias("offset", "n_hits"))
        .select("pattern_id", F.date_add("span", "offset").alias("run_date"), "n_hits")
    )
