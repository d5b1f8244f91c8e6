"""Replay logged requests against the served collection, evaluating each distinct search only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.hits import (
    with_request_hits,
    find_first_hits,
    flag_top_hit_candidates,
)
from cardloom.operators.matching import prepare_searches
from cardloom.operators.ranking import top_per_group
from cardloom.operators.requests import deduplicate_requests, count_requests_per_text
from cardloom.plans.traffic.keystrokes import get_settled_requests
from cardloom.schemas import HITS_PER_SEARCH
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize


def answers(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the first 20 matching document IDs per request, or null if its text is missing or malformed."""
    return with_request_hits(
        prepare_searches(requests),
        deduplicate_requests(requests, "search_text"),
        documents,
    )


def find_zero_hit_searches(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the texts of completed searches that are malformed or have no matches."""
    count_exprs = F.count("*").alias("n_searches"), F.count_distinct(
        "visitor_id"
    ).alias("n_visitors")
    texts = materialize(
        get_settled_requests(requests)
        .dropna(subset="search_text")
        .groupBy("search_text")
        .agg(*count_exprs)
    )
    searches = prepare_searches(texts)
    with_first_hit = searches.attach(
        searches.identify(texts), find_first_hits(searches, documents, limit=1)
    )
    is_malformed = F.col("pattern_id").isNull().alias("malformed")
    return with_first_hit.filter(F.col("doc_id").isNull()).select(
        "search_text", is_malformed, "n_searches", "n_visitors"
    )


def compute_document_exposure(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the requests that match each document and those that rank it in their first 20 hits.

    Matches are aggregated per document as they are found. Only the few top-hit candidates keep a row per pattern.
    """
    texts = materialize(count_requests_per_text(requests))
    searches = prepare_searches(texts)
    request_counts = (
        searches.identify(texts)
        .groupBy("pattern_id")
        .agg(F.sum("n_requests").alias("n_requests"))
    )
    candidate_pattern_id = F.when(F.col("may_be_shown"), F.col("pattern_id")).alias(
        "showing"
    )
    matches = searches.attach(
        flag_top_hit_candidates(searches, documents), request_counts
    )
    match_counts = materialize(
        matches.groupBy("doc_id", candidate_pattern_id).agg(
            F.sum("n_requests").alias("n_matched")
        )
    )
    top_hits = top_per_group(
        match_counts.dropna(subset="showing"),
        ["showing"],
        ["doc_id"],
        HITS_PER_SEARCH,
        "hit_no",
    )
    return (
        documents.select("doc_id")
        .unionByName(
            match_counts.select("doc_id", "n_matched"), allowMissingColumns=True
        )
        .unionByName(
            top_hits.select("doc_id", F.col("n_matched").alias("n_shown")),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_matched", "n_shown")
            )
        )
    )


def search_as_you_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search results for every logged keystroke."""
    return answers(*_read_inputs(spark, data_dir))


def zero_hit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed searches that produced no results."""
    return find_zero_hit_searches(*_read_inputs(spark, data_dir))


def card_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each served card matched a request and how often it was shown."""
    return compute_document_exposure(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_requests"), read_table(
        spark, data_dir, "served_cards"
    )
