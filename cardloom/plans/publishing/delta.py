"""Publish a daily snapshot incrementally, using the minimal set of deletes and inserts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import fingerprint
from cardloom.operators.joins import lookup_join, repeated
from cardloom.operators.ordered import with_group_position
from cardloom.plans.loading import create_scratch_lake
from cardloom.schemas import CARD_FIELDS
from cardloom.sources.tables import read_table
from cardloom.storage.collection import Collection, assign_doc_ids
from cardloom.storage.workspace import materialize, materialize_with_metrics


class Delta(NamedTuple):
    """A change set: the `doc_id`s to delete, the cards to insert, and the total number of changes."""

    deletes: DataFrame
    inserts: DataFrame
    size: int


def plan_delta(documents: DataFrame, target: DataFrame) -> Delta:
    """Compute the changes that make `documents` match `target`, including duplicates. The oldest duplicates are kept.

    The two sides are compared by row count per fingerprint, so full rows are processed only where the counts differ.
    """
    content_hash = fingerprint(*CARD_FIELDS).alias("content")
    current_rows = documents.select(content_hash, "doc_id")
    target_rows = target.select(content_hash, *CARD_FIELDS)
    n_current = F.col("n_held")
    n_target = F.col("n_wanted")
    counts = (
        current_rows.unionByName(
            target_rows.select("content"), allowMissingColumns=True
        )
        .groupBy("content")
        .agg(
            F.count("doc_id").alias("n_held"),
            F.count_if(F.col("doc_id").isNull()).alias("n_wanted"),
        )
        .filter(n_current != n_target)
    )
    counts, metrics = materialize_with_metrics(
        counts, size=F.zeroifnull(F.sum(F.abs(n_current - n_target)))
    )

    surplus = materialize(
        lookup_join(
            current_rows, counts.filter(n_current > n_target), ["content"], "inner"
        )
    )
    deletes = with_group_position(surplus, ["content"], ["doc_id"]).filter(
        F.col("position") > n_target
    )
    missing = materialize(
        lookup_join(
            target_rows, counts.filter(n_current < n_target), ["content"], "inner"
        ).distinct()
    )
    inserts = repeated(missing, n_target - n_current, metrics["size"])
    return Delta(
        materialize(deletes.select("doc_id")),
        inserts.select(*CARD_FIELDS),
        metrics["size"],
    )


def publish_changes(collection: Collection, cards: DataFrame) -> Delta:
    """Sync the collection to the latest snapshot in `cards` in one new version. Write no rows if nothing changed."""
    latest_date = cards.agg(F.max("run_date")).first()[0]
    delta = plan_delta(
        collection.read(), cards.filter(F.col("run_date") == latest_date)
    )
    metadata = {"day": latest_date.isoformat()} if latest_date else {}
    if delta.size:
        max_id = collection.highest_id()
        inserts = assign_doc_ids(
            delta.inserts.withColumn("last_seen", F.lit(latest_date).cast("date")),
            max_id,
        )
        collection.upsert(inserts, delta.deletes, highest_id=max_id, **metadata)
    elif latest_date and latest_date != collection.published_day():
        collection.annotate(**metadata)
    return delta


def publish_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the served collection to the latest final snapshot and return the outcome for each document."""
    collection = create_scratch_lake(spark, data_dir, "served_cards").collection
    previous_docs = collection.read()
    delta = publish_changes(collection, read_table(spark, data_dir, "final_cards"))

    deleted = delta.deletes.withColumn("outcome", F.lit("delete"))
    existing = previous_docs.join(deleted, "doc_id", "left").na.fill(
        {"outcome": "keep"}
    )
    inserted = delta.inserts.withColumn("outcome", F.lit("insert"))
    return existing.unionByName(inserted, allowMissingColumns=True).select(
        "outcome", "doc_id", *CARD_FIELDS
    )
