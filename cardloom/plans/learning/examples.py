"""Build training and holdout examples from raw cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.operators.reshape import explode_records, select_nested_fields

HOLDOUT_MODULUS = 5


def build_card_examples(pages: DataFrame, field: str, label: Column) -> DataFrame:
    """Return one row per distinct name and rules text, with the minimum `label` derived from `field`.

    About 20% of rows are flagged `held_out` for evaluation. The split depends only on the name, so
    reprints and text variants of a held-out card never leak into the training set.
    """
    return (
        explode_records(
            pages.select(select_nested_fields("cards", ["name", "text", field]))
        )
        .filter((F.col("name") != "") & (F.col("text") != ""))
        .groupBy("name", "text")
        .agg(F.min(label).alias("label"))
        .withColumn("held_out", F.length("name") % HOLDOUT_MODULUS == 0)
    )


def is_training_example() -> Column:
    return F.col("label").isNotNull() & ~F.col("held_out")
