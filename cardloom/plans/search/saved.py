"""Run a table of saved searches (term_id, search_text). A rejected term never fails the rest of the batch."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.documents import (
    collect_sorted_cards,
    from_envelope,
    to_envelope,
)
from cardloom.functions.patterns import refusal
from cardloom.functions.text import list_entries
from cardloom.operators.hits import (
    expand_results_to_terms,
    find_first_hits,
    flag_top_hit_candidates,
)
from cardloom.operators.joins import lookup_join
from cardloom.operators.matching import LITERAL_DIALECT, Searches, prepare_searches
from cardloom.operators.ranking import top_per_group
from cardloom.operators.requests import deduplicate_requests
from cardloom.operators.reshape import fill_null_strings
from cardloom.schemas import CARD_FIELDS, HITS_PER_SEARCH
from cardloom.sources.tables import read_table
from cardloom.storage.files import Location
from cardloom.storage.workspace import Workspace, materialize

log = logging.getLogger(__name__)

VALUES_PER_FACET = 5


def search_many(
    terms: DataFrame, documents: DataFrame, refusals: Location | None = None
) -> DataFrame:
    """Return the first 20 hits per term. Rejected terms are written to `refusals`, a new directory, if given."""
    searches = prepare_searches(terms)
    if refusals:
        _report_rejected_terms(searches, terms, refusals)
    hits = expand_results_to_terms(
        searches, terms, find_first_hits(searches, documents, CARD_FIELDS)
    )
    return hits.select("term_id", "hit_no", "doc_id", *CARD_FIELDS)


def get_rejected_terms(terms: DataFrame) -> DataFrame:
    """Return the terms that fail validation, with the rejection `reason`."""
    return terms.withColumn("reason", refusal(F.col("search_text"))).dropna(
        subset="reason"
    )


def find_literal_matches(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the first 20 case-insensitive literal matches per term, with the total hit count."""
    searches = prepare_searches(terms, LITERAL_DIALECT)
    candidate_cols = (
        F.when(F.col("may_be_shown"), F.col(name)).alias(name)
        for name in ("doc_id", "name")
    )
    counts = materialize(
        flag_top_hit_candidates(searches, documents)
        .groupBy("pattern_id", *candidate_cols)
        .count()
    )
    top_hits = top_per_group(
        counts.dropna(subset="doc_id"),
        ["pattern_id"],
        ["doc_id"],
        HITS_PER_SEARCH,
        "hit_no",
    )
    hits = searches.attach(
        top_hits, counts.groupBy("pattern_id").agg(F.sum("count").alias("n_hits"))
    )
    return expand_results_to_terms(searches, terms, hits).select(
        "term_id", "hit_no", "doc_id", "name", "n_hits"
    )


def find_all_matches(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Return all matching documents per term, with flags for the fields that matched."""
    searches = prepare_searches(terms)
    matches = expand_results_to_terms(searches, terms, searches.matches(documents))
    return matches.select("term_id", "doc_id", "in_name", "in_text", "in_artist")


def build_responses(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Build the JSON response `body`, `{"cards": [...]}`, for each term. Rejected terms are omitted."""
    searches = prepare_searches(terms)
    hits = find_first_hits(searches, documents, CARD_FIELDS)
    card_lists = hits.groupBy("pattern_id").agg(
        collect_sorted_cards("hit_no").alias("cards")
    )
    results = lookup_join(
        searches.identify(terms).dropna(subset="pattern_id"), card_lists, ["pattern_id"]
    )
    return results.select(
        "term_id", to_envelope(F.coalesce("cards", F.array())).alias("body")
    )


def rank_card_names(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the top 20 card names per term, ranked by matched field: name (tier 1), text (2), then artist (3)."""
    searches = prepare_searches(terms)
    tiers = {1: "in_name", 2: "in_text", 3: "in_artist"}
    # Take the lowest `doc_id` in the best matching tier. Using `min` on scalars keeps this a hash aggregate.
    min_doc_ids = {
        tier: F.min(F.when(F.col(flag), F.col("doc_id")))
        for tier, flag in tiers.items()
    }
    names = (
        fill_null_strings(searches.matches(documents), ["name"])
        .groupBy("pattern_id", "name")
        .agg(
            F.coalesce(*min_doc_ids.values()).alias("doc_id"),
            F.coalesce(
                *(
                    F.when(doc_id.isNotNull(), tier)
                    for tier, doc_id in min_doc_ids.items()
                )
            ).alias("tier"),
            F.count("*").alias("n_docs"),
        )
    )
    ranked = top_per_group(
        names, ["pattern_id"], ["tier", "doc_id"], HITS_PER_SEARCH, "hit_no"
    )
    return expand_results_to_terms(searches, terms, ranked).select(
        "term_id", "hit_no", "name", "doc_id", "tier", "n_docs"
    )


def compute_facets(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the most frequent artists and subtypes across all matches for each term."""
    searches = prepare_searches(terms)
    # The artist is at index 0, so a value's position identifies its facet. The array is built once per document.
    facet_values = F.concat(
        F.array("artist"), F.coalesce(list_entries("subtypes"), F.array())
    )
    counts = (
        searches.matches(documents.withColumn("values", facet_values))
        .select(
            "pattern_id", F.posexplode_outer("values").alias("place", "facet_value")
        )
        .filter(F.col("facet_value") != "")
        .withColumn("facet", F.when(F.col("place") == 0, "artist").otherwise("subtype"))
        .groupBy("pattern_id", "facet", "facet_value")
        .agg(F.count("*").alias("n_docs"))
    )
    order_by = [F.desc("n_docs"), "facet_value"]
    ranked = top_per_group(
        counts, ["pattern_id", "facet"], order_by, VALUES_PER_FACET, "facet_rank"
    )
    return expand_results_to_terms(searches, terms, ranked).select(
        "term_id", "facet", "facet_rank", "facet_value", "n_docs"
    )


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 served cards per saved search. Write rejected searches separately and log their count."""
    return search_many(
        *_read_inputs(spark, data_dir),
        refusals=Workspace(spark, "search").root / "refused"
    )


def refused_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected text from saved searches and requests, with its reason, term count and request count."""
    terms = read_table(spark, data_dir, "search_terms")
    requests = deduplicate_requests(
        read_table(spark, data_dir, "search_requests"), "search_text"
    )
    by_text = terms.unionByName(requests, allowMissingColumns=True).groupBy(
        "search_text"
    )
    return get_rejected_terms(
        by_text.agg(
            F.count("term_id").alias("n_terms"),
            F.count("request_id").alias("n_requests"),
        )
    )


def search_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches as literal strings, so that symbols such as +1/+1 can be matched."""
    return find_literal_matches(*_read_inputs(spark, data_dir))


def search_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for each saved search, with no result limit."""
    return find_all_matches(*_read_inputs(spark, data_dir))


def search_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response body for each saved search, with the cards a client would parse from it."""
    responses = build_responses(*_read_inputs(spark, data_dir)).withColumn(
        "cards", from_envelope(F.col("body"))
    )
    return responses.select(
        "term_id", "body", F.array_size("cards").alias("n_cards"), "cards"
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hits per saved search, with reprints deduplicated and name matches ranked first."""
    return rank_card_names(*_read_inputs(spark, data_dir))


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five values of the artist and subtype facets for each saved search."""
    return compute_facets(*_read_inputs(spark, data_dir))


def _report_rejected_terms(
    searches: Searches, terms: DataFrame, output_dir: Location
) -> None:
    reason = F.when(F.col("search_text").isNull(), "missing").otherwise("malformed")
    rejected = (
        searches.identify(terms)
        .filter(F.col("pattern_id").isNull())
        .withColumn("reason", reason)
    )
    metrics = Observation()
    rejected.drop("pattern_id").observe(
        metrics, F.count("*").alias("n_terms")
    ).write.json(output_dir.path)
    if metrics.get["n_terms"]:
        log.warning(
            "%d saved searches were refused; they are listed in %s",
            metrics.get["n_terms"],
            output_dir.path,
        )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_terms"), read_table(
        spark, data_dir, "served_cards"
    )
