"""Audit the freshness of served documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import fingerprint
from cardloom.operators.calendar import latest_run_date
from cardloom.operators.joins import lookup_join
from cardloom.operators.reshape import fill_null_strings
from cardloom.schemas import CARD_FIELDS
from cardloom.sources.tables import read_table


def freshness(documents: DataFrame, cards: DataFrame) -> DataFrame:
    """Return, per document, the number of run dates with an identical final row, the latest one, and its freshness."""
    content_hash = fingerprint(*CARD_FIELDS).alias("content")
    history = cards.groupBy(content_hash).agg(
        F.count_distinct("run_date").alias("n_days"),
        F.max("run_date").alias("last_seen"),
    )
    status = (
        F.when(F.col("last_seen").isNull(), "unbacked")
        .when(F.col("last_seen") == latest_run_date(cards), "current")
        .otherwise("outdated")
    )
    joined = lookup_join(
        fill_null_strings(documents).select("doc_id", content_hash),
        history,
        ["content"],
    )
    return joined.select(
        "doc_id",
        F.zeroifnull("n_days").alias("n_days"),
        "last_seen",
        status.alias("freshness"),
    )


def collection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each served document as current, outdated or unbacked (not found in any stored snapshot)."""
    return freshness(
        read_table(spark, data_dir, "served_cards"),
        read_table(spark, data_dir, "final_cards"),
    )
