"""A trigram index over the searched fields, so literal searches read posting lists instead of scanning all text."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import char_ngrams
from cardloom.operators.hits import expand_results_to_terms
from cardloom.operators.joins import lookup_join, prune_by_join_keys
from cardloom.operators.matching import LITERAL_DIALECT, Searches, prepare_searches
from cardloom.operators.postings import NGRAM_SIZE, POSTINGS_SCHEMA, build_posting_lists
from cardloom.operators.ranking import first_per_group
from cardloom.plans.loading import create_scratch_lake
from cardloom.schemas import SEARCHED_FIELDS
from cardloom.sources.tables import read_table
from cardloom.storage.lake import Lake
from cardloom.storage.versioned import VersionedTable
from cardloom.storage.workspace import materialize

log = logging.getLogger(__name__)


class SearchIndex(VersionedTable):
    """An inverted index that maps each lowercase trigram to one or more posting lists of document ids.

    The index is partitioned by document and each file is sorted by trigram hash. As a result, building it needs
    no shuffle, frequent trigrams cause no skew, and lookups can skip data within each file using Parquet
    statistics.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake.root / "index", f"gram_hash int, {POSTINGS_SCHEMA}")
        self.collection = lake.collection

    def rebuild(self) -> None:
        """Rebuild the index from the current collection and record the version it was built from."""
        source = self.collection.version()
        postings = build_posting_lists(
            self.collection.read(source), [F.lower(field) for field in SEARCHED_FIELDS]
        )
        self.replace(
            _with_gram_hash(postings).sortWithinPartitions("gram_hash"),
            built_from=source.base + source.upserts,
        )

    def statistics(self) -> DataFrame:
        """Return the document count and `doc_id` range for each trigram."""
        return _summarize_postings(self.read())

    def find(self, terms: DataFrame) -> DataFrame:
        """Return `term_id` and `doc_id` for every case-insensitive literal match in the collection.

        Only documents containing a term's rarest trigram are checked. Terms shorter than a trigram fall back to
        a full scan, as do all terms if the collection has changed since the index was built.
        """
        source = self.collection.version()
        index_version = self.version()
        documents = self.collection.read(source)
        if index_version.notes.get("built_from") != source.base + source.upserts:
            log.warning(
                "the index is out of date, so the whole collection is scanned; rebuild it"
            )
            return _scan_documents(
                prepare_searches(terms, LITERAL_DIALECT), terms, documents
            )

        terms = terms.withColumn("needle", F.lower("search_text"))
        can_use_index = F.length("needle") >= NGRAM_SIZE
        candidates = materialize(
            _candidates(
                self.read(index_version),
                terms.filter(can_use_index).select("needle").distinct(),
            )
        )
        contains_term = reduce(
            or_, (F.lower(field).contains(F.col("needle")) for field in SEARCHED_FIELDS)
        )
        verified = candidates.join(
            prune_by_join_keys(documents, candidates, "doc_id"), "doc_id"
        ).filter(contains_term)
        hits = lookup_join(
            verified.select("needle", "doc_id"), terms, ["needle"], "inner"
        ).select("term_id", "doc_id")

        short_searches = prepare_searches(terms.filter(~can_use_index), LITERAL_DIALECT)
        return (
            hits.union(_scan_documents(short_searches, terms, documents))
            if short_searches.n_patterns
            else hits
        )


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the served collection and return per-trigram statistics from the stored index."""
    return _build_index(spark, data_dir).statistics()


def search_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all literal matches for each saved search using the index."""
    return _build_index(spark, data_dir).find(
        read_table(spark, data_dir, "search_terms")
    )


def _build_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    index = SearchIndex(create_scratch_lake(spark, data_dir, "served_cards"))
    index.rebuild()
    return index


def _scan_documents(
    searches: Searches, terms: DataFrame, documents: DataFrame
) -> DataFrame:
    return expand_results_to_terms(searches, terms, searches.matches(documents)).select(
        "term_id", "doc_id"
    )


def _candidates(postings: DataFrame, queries: DataFrame) -> DataFrame:
    gram = F.explode(F.array_distinct(char_ngrams(F.col("needle"), NGRAM_SIZE)))
    query_grams = _with_gram_hash(queries.withColumn("gram", gram))
    postings = prune_by_join_keys(postings, query_grams, "gram_hash")
    gram_stats = lookup_join(query_grams, _summarize_postings(postings), ["gram"])
    rarest_grams = first_per_group(
        gram_stats, ["needle"], [F.asc_nulls_first("n_docs"), "gram"]
    )
    posting_lists = lookup_join(
        postings, materialize(rarest_grams.select("needle", "gram")), ["gram"], "inner"
    )
    return posting_lists.select("needle", F.explode("doc_ids").alias("doc_id"))


def _with_gram_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("gram_hash", F.hash("gram"))


def _summarize_postings(postings: DataFrame) -> DataFrame:
    return postings.groupBy("gram").agg(
        F.sum(F.array_size("doc_ids")).alias("n_docs"),
        F.min(F.array_min("doc_ids")).alias("min_doc_id"),
        F.max(F.array_max("doc_ids")).alias("max_doc_id"),
    )
