"""Predict a card's first subtype from its name and rules text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import null_if_empty, words
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import first_per_group
from cardloom.plans.learning.examples import build_card_examples, is_training_example
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize

# A rule's vote weight is its precision raised to this power, so one high-precision token outweighs many weak ones.
_VOTE_WEIGHT_EXPONENT = 5


def train_word_rules(train_df: DataFrame) -> DataFrame:
    """Learn one rule per token (`clue`): its most frequent label (`predicted`) and its vote `weight`.

    The model is a DataFrame, so neither the vocabulary nor the label set has to fit in memory.
    """
    counts = (
        train_df.select("label", F.explode(_extract_tokens()).alias("clue"))
        .groupBy("clue", "label")
        .count()
    )
    precision = F.max("count") / (F.sum("count") + 1)
    return counts.groupBy("clue").agg(
        F.min(F.struct(-F.col("count"), "label"))["label"].alias("predicted"),
        # Integer weights keep vote totals deterministic regardless of summation order.
        F.ceil(F.pow(precision, _VOTE_WEIGHT_EXPONENT) * 1e9).alias("weight"),
    )


def predict_subtypes(pages: DataFrame) -> DataFrame:
    """Predict each example's subtype by weighted token vote, or use the most frequent subtype if no token is known."""
    examples = build_card_examples(
        pages, "subtypes", null_if_empty(F.get("subtypes", 0))
    )
    examples = materialize(
        examples.withColumn("example", F.monotonically_increasing_id())
    )
    train_df = examples.filter(is_training_example())

    tokens = examples.select("example", F.explode(_extract_tokens()).alias("clue"))
    matched_rules = lookup_join(
        tokens, materialize(train_word_rules(train_df)), ["clue"]
    ).dropna()
    votes = matched_rules.groupBy("example", "predicted").agg(
        F.sum("weight").alias("votes")
    )
    predictions = first_per_group(votes, ["example"], [F.desc("votes"), "predicted"])
    default_label = (
        train_df.groupBy("label")
        .count()
        .agg(F.min(F.struct(-F.col("count"), "label"))["label"])
        .scalar()
    )
    return examples.join(predictions, "example", "left").select(
        "name",
        "text",
        F.col("label").alias("subtype"),
        "held_out",
        F.coalesce("predicted", default_label).alias("predicted"),
    )


def learn_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted first subtype for each distinct name and rules text in the raw pages."""
    return predict_subtypes(read_table(spark, data_dir, "raw_pages"))


def _extract_tokens() -> Column:
    """Return distinct name and text tokens, plus `name:`-prefixed copies of name tokens, which are more predictive."""
    name_tokens = words(F.lower("name"))
    text_tokens = words(F.lower("text"))
    prefixed_name_tokens = F.transform(
        name_tokens, lambda token: F.concat(F.lit("name:"), token)
    )
    return F.array_distinct(F.concat(name_tokens, text_tokens, prefixed_name_tokens))
