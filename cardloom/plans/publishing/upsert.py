"""Publish by upsert, so that an incomplete download never deletes documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.operators.snapshots import get_latest_cards
from cardloom.plans.loading import create_scratch_lake
from cardloom.schemas import CARD_FIELDS, CARD_KEY
from cardloom.sources.tables import read_table
from cardloom.storage.collection import Collection, assign_doc_ids


def merge_cards(collection: Collection, cards: DataFrame) -> int:
    """Upsert cards: update all documents with a matching card key and insert each new card once. Nothing is deleted.

    `cards` may span many run dates. Only each card's latest record is merged, which is equivalent to merging day by
    day. Newer documents are never overwritten. Returns the previous maximum id; all inserted ids are greater.
    """
    max_id = collection.highest_id()
    documents = collection.read().select(
        "doc_id", *CARD_KEY, F.col("last_seen").alias("held")
    )
    latest = get_latest_cards(cards).withColumnRenamed("run_date", "last_seen")
    # Documents can be heavily skewed by card key, so put them on the side of the join that can be split.
    matched = lookup_join(documents, latest, CARD_KEY, "inner")
    updates = matched.filter(
        F.col("held").isNull() | (F.col("held") <= F.col("last_seen"))
    ).drop("held")
    inserts = latest.join(
        documents.select(*CARD_KEY).distinct(), list(CARD_KEY), "left_anti"
    )
    days = [
        day
        for day in (cards.agg(F.max("run_date")).first()[0], collection.published_day())
        if day
    ]
    metadata = {"day": max(days).isoformat()} if days else {}
    collection.upsert(
        updates.unionByName(assign_doc_ids(inserts, max_id)),
        highest_id=max_id,
        **metadata
    )
    return max_id


def publish_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all final snapshots into the served collection and return its contents."""
    collection = create_scratch_lake(spark, data_dir, "served_cards").collection
    previous_max_id = merge_cards(
        collection, read_table(spark, data_dir, "final_cards")
    )
    old_doc_id = F.when(F.col("doc_id") <= previous_max_id, F.col("doc_id"))
    return collection.read().select(
        old_doc_id.alias("old_doc_id"), *CARD_FIELDS, "last_seen"
    )
