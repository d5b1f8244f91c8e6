"""Classification, frequency and latency statistics for search texts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.patterns import SPECIAL_CHARACTERS, refusal
from cardloom.operators.requests import deduplicate_requests, count_requests_per_text
from cardloom.sources.tables import read_table

TEXT_LENGTH_CAP = 10
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# These sketch sizes limit quantile rank error to 0.01% of the group and count error to 0.03% of all requests.
_QUANTILE_ACCURACY = 10_000
_MAX_TRACKED_TEXTS = 10_000


def classify_search_texts(requests: DataFrame) -> DataFrame:
    """Count requests per distinct text and classify each text as missing, empty, malformed, pattern or plain."""
    text = F.col("search_text")
    kind = (
        F.when(text.isNull(), "missing")
        .when(text == "", "empty")
        .when(refusal(text).isNotNull(), "malformed")
        .when(text.rlike(SPECIAL_CHARACTERS), "pattern")
        .otherwise("plain")
    )
    return count_requests_per_text(requests).select(
        text, kind.alias("kind"), "n_requests"
    )


def estimate_latency_by_length(requests: DataFrame) -> DataFrame:
    """Estimate latency percentiles per text length with mergeable sketches. Lengths are capped at `TEXT_LENGTH_CAP`."""
    capped_length = F.least(F.length("search_text"), F.lit(TEXT_LENGTH_CAP))
    valid_requests = requests.dropna(subset=["search_text", "latency_ms"]).withColumn(
        "text_length", capped_length
    )
    quantiles = F.percentile_approx(
        "latency_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_requests(valid_requests, "text_length", "latency_ms")
        .groupBy("text_length")
        .agg(
            F.count("*").alias("n_requests"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_texts(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find texts that account for at least `min_share` of requests, using a fixed-size frequent-items sketch.

    The sketch never undercounts, so there are no false negatives.
    """
    deduplicated = deduplicate_requests(
        requests.dropna(subset="search_text"), "search_text"
    )
    k = math.ceil(2 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("search_text"),
        F.lit(k),
        F.lit(max(k, _MAX_TRACKED_TEXTS)),
    )
    return (
        deduplicated.agg(top_k.alias("top"), F.count("*").alias("total_requests"))
        .select(F.inline("top").alias("search_text", "est_requests"), "total_requests")
        .filter(F.col("est_requests") / F.col("total_requests") >= min_share)
    )


def check_search_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the logged search texts, separating plain text and patterns from invalid input."""
    return classify_search_texts(read_table(spark, data_dir, "search_requests"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 latency by search text length."""
    return estimate_latency_by_length(read_table(spark, data_dir, "search_requests"))


def approx_top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts that account for at least 0.5% of requests, whose results are worth caching."""
    return find_frequent_texts(read_table(spark, data_dir, "search_requests"))
