"""Group card names into families linked by renames and shared printings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.graph import connected_components
from cardloom.operators.joins import lookup_join
from cardloom.operators.snapshots import filter_cards_with_id
from cardloom.schemas import CARD_KEY
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize


def find_name_families(cards: DataFrame) -> DataFrame:
    """Return each name with its family's minimum name, name count and id count.

    A family is a connected component of names that share an id. Each name is linked only to the id's minimum
    name, which yields the same components with one edge per name instead of one per pair.
    """
    card_keys = materialize(
        cards.filter(F.col("name") != "").select(*CARD_KEY).distinct()
    )
    min_names = (
        filter_cards_with_id(card_keys)
        .groupBy("multiverseid")
        .agg(F.min("name").alias("head"))
    )
    edges = lookup_join(
        filter_cards_with_id(card_keys), min_names, ["multiverseid"]
    ).filter(F.col("name") != F.col("head"))
    labels = connected_components(
        edges.select(
            F.col("name").alias("left"), F.col("head").alias("right")
        ).distinct()
    )

    # Attribute each id to its minimum name so that it is counted once per family.
    id_counts = min_names.select(
        F.col("head").alias("name"), F.lit(1).alias("n_ids")
    ).union(card_keys.select("name", F.lit(0)))
    names = lookup_join(
        id_counts.groupBy("name").agg(F.sum("n_ids").alias("n_ids")),
        labels.toDF("name", "family"),
        ["name"],
    )
    names = materialize(names.withColumn("family", F.coalesce("family", "name")))
    families = names.groupBy("family").agg(
        F.min("name").alias("family_name"),
        F.count("*").alias("n_names"),
        F.sum("n_ids").alias("n_ids"),
    )
    return lookup_join(names.select("name", "family"), families, ["family"]).drop(
        "family"
    )


def card_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the family of every card name across all days in the final layer."""
    return find_name_families(read_table(spark, data_dir, "final_cards"))
