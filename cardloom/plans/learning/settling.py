"""Predict whether a request is settled, i.e. the final keystroke of a search."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.dates import to_microseconds
from cardloom.operators.joins import lookup_join
from cardloom.operators.ordered import min_aggregate
from cardloom.operators.requests import deduplicate_requests
from cardloom.plans.traffic.keystrokes import (
    DEBOUNCE_INTERVAL,
    aggregate_later_requests,
)
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize_with_metrics


def predict_settled_requests(requests: DataFrame) -> DataFrame:
    """Return the `settled` label and predicted `score` for each request on the last UTC day, training on earlier days.

    The model is a logistic regression on the search text's historical settle rate and text shape features.
    """
    labelled, time_metrics = materialize_with_metrics(
        _label_requests(requests), last=F.zeroifnull(F.max("moment"))
    )
    midnight_micros = time_metrics["last"] - time_metrics["last"] % to_microseconds(
        timedelta(days=1)
    )
    # Exclude the last debounce interval before midnight from training: those labels are not yet known at the cutoff.
    train_df = labelled.filter(
        F.col("moment") < midnight_micros - to_microseconds(DEBOUNCE_INTERVAL)
    )
    test_df = labelled.filter(F.col("moment") >= midnight_micros)

    text_stats = train_df.groupBy("text").agg(
        F.count("*").alias("n_sent"), F.count_if("settled").alias("n_settled")
    )
    text_stats, metrics = materialize_with_metrics(
        text_stats, rate=F.try_divide(F.sum("n_settled"), F.sum("n_sent"))
    )
    base_rate = metrics["rate"] or 0.0
    if base_rate in (0, 1):
        return test_df.select("request_id", "settled", F.lit(base_rate).alias("score"))

    # Aggregate requests with the same text and label into one weighted example. Use leave-one-out counts
    # to prevent target leakage; otherwise the model would overfit to the rate of texts seen only once.
    n_sent = F.col("n_sent")
    n_settled = F.col("n_settled")
    label = F.col("label")
    examples = (
        text_stats.withColumn("label", F.explode(F.lit([0, 1])))
        .withColumn(
            "weight", F.when(label == 1, n_settled).otherwise(n_sent - n_settled)
        )
        .filter(F.col("weight") > 0)
        .groupBy(
            label,
            F.array(*_build_features(n_sent - 1, n_settled - label, base_rate)).alias(
                "features"
            ),
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumn("features", array_to_vector(F.col("features")))
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-3).fit(
        examples
    )

    features = _build_features(F.zeroifnull(n_sent), F.zeroifnull(n_settled), base_rate)
    log_odds = model.intercept + sum(
        float(weight) * value for weight, value in zip(model.coefficients, features)
    )
    score = 1 / (1 + F.exp(-log_odds))
    return lookup_join(test_df, text_stats, ["text"]).select(
        "request_id", "settled", score.alias("score")
    )


def learn_settled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted settle probability and actual outcome for each request on the log's last day."""
    return predict_settled_requests(read_table(spark, data_dir, "search_requests"))


def _label_requests(requests: DataFrame) -> DataFrame:
    time_micros = F.unix_micros("requested_at")
    keystrokes = deduplicate_requests(
        requests, "visitor_id", "requested_at", "search_text"
    )
    is_settled = F.col("next").isNull() | (
        F.col("next") - time_micros > to_microseconds(DEBOUNCE_INTERVAL)
    )
    return aggregate_later_requests(keystrokes, next=min_aggregate(time_micros)).select(
        "request_id",
        time_micros.alias("moment"),
        F.lower("search_text").alias("text"),
        is_settled.alias("settled"),
    )


def _build_features(
    n_sent: Column, n_settled: Column, base_rate: float
) -> list[Column]:
    rate = (n_settled + base_rate) / (n_sent + 1)
    text = F.coalesce("text", F.lit(""))
    features = [
        F.log(rate / (1 - rate)),
        n_sent == 0,
        F.log1p(F.length(text)),
        text == "",
        text.endswith(" "),
    ]
    return [feature.cast("double") for feature in features]
