"""Select the top hits of each search in document order and map them back to terms or requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.operators.matching import Searches
from cardloom.operators.ranking import top_per_group
from cardloom.schemas import HITS_PER_SEARCH, SEARCHED_FIELDS
from cardloom.storage.workspace import materialize

# The first id range is sized to produce at most roughly this many matches, subject to a minimum size that
# justifies a separate pass. Each subsequent range grows by a constant factor.
FIRST_STRETCH_MATCHES = 1_000_000
SHORTEST_STRETCH = 4_000
STRETCH_GROWTH = 200
_SAMPLES_PER_BOUNDARY = 3

MAX_BROADCAST_TERMS = 1_000_000


def find_first_hits(
    searches: Searches,
    documents: DataFrame,
    columns: tuple[str, ...] = (),
    limit: int = HITS_PER_SEARCH,
) -> DataFrame:
    """Return `pattern_id`, `doc_id`, `columns` and `hit_no` for each pattern's `limit` matches with the lowest ids.

    Documents are scanned in id ranges of increasing size. A pattern is dropped once it reaches `limit` hits, since
    later documents can't outrank them. Common patterns, whose matches would be expensive to sort, therefore finish
    after a few thousand documents, and only rare ones run against the whole collection.
    """

    def select_top_hits(matches: DataFrame) -> DataFrame:
        return top_per_group(matches, ["pattern_id"], ["doc_id"], limit, "hit_no")

    def accumulate_matches(batch: DataFrame) -> DataFrame:
        matches = searches.matches(batch).select("pattern_id", "doc_id", *columns)
        return matches if hits is None else matches.union(hits.drop("hit_no"))

    hits = None
    for last_id in _sample_range_boundaries(documents, searches.n_patterns):
        hits = materialize(
            select_top_hits(
                accumulate_matches(documents.filter(F.col("doc_id") <= last_id))
            )
        )
        documents = documents.filter(F.col("doc_id") > last_id)
        searches = searches.without(hits.filter(F.col("hit_no") == limit))
        if not searches.n_patterns:
            return hits
    return select_top_hits(accumulate_matches(documents))


def flag_top_hit_candidates(
    searches: Searches,
    documents: DataFrame,
    order: str = "doc_id",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return all matches, with `may_be_shown` false for most of those outside the top 20 by `order`.

    This lets a job compute both totals and top hits in one pass by aggregating the unflagged matches.
    The cutoffs come from a small initial range of documents. The top 20 are taken per pattern and `keys`.
    """
    matches = searches.matches(documents)
    group_keys = ["pattern_id", *keys]
    boundaries = _sample_range_boundaries(
        documents.select(F.col(order).alias("doc_id")), searches.n_patterns
    )
    if not boundaries:
        return matches.withColumn("may_be_shown", F.lit(True))
    initial_matches = searches.matches(documents.filter(F.col(order) <= boundaries[0]))
    cutoffs = top_per_group(
        initial_matches, group_keys, [order], HITS_PER_SEARCH, "hit_no"
    ).filter(F.col("hit_no") == HITS_PER_SEARCH)
    with_cutoff = lookup_join(
        matches,
        materialize(cutoffs.select(*group_keys, F.col(order).alias("_last"))),
        group_keys,
    )
    return with_cutoff.withColumn(
        "may_be_shown", F.col("_last").isNull() | (F.col(order) <= F.col("_last"))
    ).drop("_last")


def with_request_hits(
    searches: Searches, requests: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add `doc_ids`, each request's top hits in ascending order, or null if its search text is invalid."""
    hits = find_first_hits(searches, documents.select("doc_id", *SEARCHED_FIELDS))
    pattern_hits = hits.groupBy("pattern_id").agg(
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids")
    )
    doc_ids = F.when(F.col("pattern_id").isNotNull(), F.coalesce("doc_ids", F.array()))
    return searches.attach(searches.identify(requests), pattern_hits).select(
        *requests.columns, doc_ids.alias("doc_ids")
    )


def expand_results_to_terms(
    searches: Searches, terms: DataFrame, results: DataFrame
) -> DataFrame:
    """Join each pattern's results to every `term_id` that uses it. `searches` must be prepared from `terms`."""
    term_patterns = searches.identify(terms).select("term_id", "pattern_id").dropna()
    # Always hint the join strategy: Spark underestimates the number of matches and might broadcast them.
    strategy = "broadcast" if searches.n_uses <= MAX_BROADCAST_TERMS else "merge"
    return lookup_join(results, term_patterns.hint(strategy), ["pattern_id"], "inner")


def _sample_range_boundaries(documents: DataFrame, n_patterns: int) -> list[int]:
    """Estimate id range boundaries for any id distribution. Poor boundaries affect performance, not correctness.

    When ids are sampled at a rate of 1/n, the smallest sampled id is roughly the nth overall. This needs only a
    minimum and works for fractions far too small for an approximate quantile. The largest of a few estimates is used.
    """
    n_docs = documents.count()
    boundary_exprs = []
    range_size = max(SHORTEST_STRETCH, FIRST_STRETCH_MATCHES // max(n_patterns, 1))
    while 2 * range_size < n_docs:
        bucket = F.floor(F.col("chance") * range_size)
        boundary_exprs.append(
            F.greatest(
                *(
                    F.min(F.when(bucket == n, F.col("doc_id")))
                    for n in range(_SAMPLES_PER_BOUNDARY)
                )
            )
        )
        range_size *= STRETCH_GROWTH
    if not boundary_exprs:
        return []
    ids = documents.select("doc_id", F.rand(seed=0).alias("chance"))
    return sorted(set(ids.agg(*boundary_exprs).first()) - {None})
