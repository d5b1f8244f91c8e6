"""Predict a card's mana cost from its rules text."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.plans.learning.examples import build_card_examples, is_training_example
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize_with_metrics

HIGHEST_COST = 20.0

# Keep the feature count low enough to solve the regression exactly in a single pass over the data.
_WORD_BUCKETS = 512
# L2 penalty expressed as a number of examples, so regularization weakens as the training set grows.
_L2_PENALTY_EXAMPLES = 100


def predict_costs(pages: DataFrame) -> DataFrame:
    """Predict each example's cost using ridge regression on its text's tokens, numeric values and length."""
    valid_cost = F.when(F.col("cmc").between(0, HIGHEST_COST), F.col("cmc"))
    examples, metrics = materialize_with_metrics(
        _with_features(build_card_examples(pages, "cmc", valid_cost)),
        training=F.count_if(is_training_example()),
    )
    if metrics["training"]:
        regression = LinearRegression(
            solver="normal", regParam=_L2_PENALTY_EXAMPLES / metrics["training"]
        )
        examples = regression.fit(examples.filter(is_training_example())).transform(
            examples
        )
        predicted = F.greatest(F.lit(0.0), F.least("prediction", F.lit(HIGHEST_COST)))
    else:
        predicted = F.lit(None).cast("double")
    return examples.select(
        "name",
        "text",
        F.col("label").alias("cmc"),
        "held_out",
        predicted.alias("predicted"),
    )


def learn_card_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted cost for each distinct name and rules text in the raw pages."""
    return predict_costs(read_table(spark, data_dir, "raw_pages"))


def _with_features(examples: DataFrame) -> DataFrame:
    """Add the `features` vector. Stronger cards tend to have larger numbers and more lines in their rules text."""
    number_strings = F.regexp_extract_all("text", F.lit("[0-9]+"), 0)
    amounts = F.transform(
        number_strings,
        lambda number: F.least(number.cast("double"), F.lit(HIGHEST_COST)),
    )
    numeric_features = {
        "least_amount": F.zeroifnull(F.array_min(amounts)),
        "greatest_amount": F.zeroifnull(F.array_max(amounts)),
        "has_amount": F.array_size(number_strings) > 0,
        "lines": F.log1p(F.regexp_count("text", F.lit("\n"))),
        "length": F.log(F.length("text")),
    }
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+|[0-9]+"), 0)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="words", numFeatures=_WORD_BUCKETS, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "words"], outputCol="features"
    )
    featurized = assembler.transform(
        hashing_tf.transform(
            examples.withColumns({**numeric_features, "tokens": tokens})
        )
    )
    return featurized.select(*examples.columns, "features")
