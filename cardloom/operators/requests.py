"""Deduplicate and aggregate the request log, which has at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return `request_id` and `columns`, one row per request. Duplicates are identical, so `distinct` is enough."""
    return requests.select("request_id", *columns).distinct()


def count_requests_per_text(requests: DataFrame) -> DataFrame:
    """Count the distinct requests per `search_text` as `n_requests`."""
    return (
        deduplicate_requests(requests, "search_text")
        .groupBy("search_text")
        .agg(F.count("*").alias("n_requests"))
    )
