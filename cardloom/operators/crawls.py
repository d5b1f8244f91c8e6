"""Deduplicate crawl responses per page and find the pages reachable through pagination links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.headers import extract_link_target
from cardloom.operators.graph import shortest_hops
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import first_per_group
from cardloom.schemas import CRAWL_KEY, PAGE_KEY
from cardloom.storage.workspace import materialize, materialize_with_metrics


def get_latest_attempts(responses: DataFrame) -> DataFrame:
    """Return the response with the highest `response_id` for each page."""
    return first_per_group(responses, PAGE_KEY, [F.desc("response_id")])


def filter_responses_by_id(responses: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Keep the responses in `selected_ids`. Bodies aren't shuffled if the excluded ids are small enough to broadcast."""
    excluded_ids = responses.select("response_id").join(
        selected_ids, "response_id", "left_anti"
    )
    return responses.join(materialize(excluded_ids), "response_id", "left_anti")


def find_reachable_pages(
    responses: DataFrame, start_ids: DataFrame | None = None
) -> DataFrame:
    """Return the `response_id` of each page reachable through next links from page 1 or from any of `start_ids`."""
    pages = follow_links(responses)
    reachable_ids = pages.dropna(subset="hops").select("response_id")
    if start_ids is None:
        return reachable_ids
    is_start = F.col("is_start").isNotNull()
    start_flags = start_ids.select("response_id", F.lit(True).alias("is_start"))
    unreached = pages.filter(F.col("hops").isNull()).join(
        start_flags, "response_id", "left"
    )
    unreached, metrics = materialize_with_metrics(unreached, starts=F.count("is_start"))
    if not metrics["starts"]:
        return reachable_ids
    pages_with_next = unreached.dropna(subset="next_url")
    edges = pages_with_next.filter(~is_start).select(
        _url_node_key("url").alias("source"), _url_node_key("next_url").alias("target")
    )
    start_nodes = pages_with_next.filter(is_start).select(
        _url_node_key("next_url").alias("node"), F.lit(1).alias("hops")
    )
    distances = shortest_hops(edges, start_nodes)
    newly_reached = unreached.filter(~is_start).join(
        distances.select("node.*"), [*CRAWL_KEY, "url"], "left_semi"
    )
    return reachable_ids.union(unreached.filter(is_start).select("response_id")).union(
        newly_reached.select("response_id")
    )


def follow_links(responses: DataFrame) -> DataFrame:
    """Return each page's `response_id`, `url`, `next_url` and minimum `hops` from page 1 (null if unreachable).

    Nearly every crawl is sequential until it ends, hits a broken link or links back. One aggregation finds that
    point regardless of crawl length. Only crawls that skip ahead or have duplicate URLs need a shortest-path search.
    """
    links = responses.select(
        *PAGE_KEY,
        "response_id",
        "url",
        extract_link_target("link", "next").alias("next_url")
    )
    pages = materialize(get_latest_attempts(links))
    prefixes, metrics = materialize_with_metrics(
        _find_sequential_prefixes(pages), detours=F.count_if("has_detour")
    )
    annotated = lookup_join(pages, prefixes, CRAWL_KEY)
    page_no = F.col("page_no")
    annotated = annotated.withColumn(
        "hops", F.when(page_no.between(1, F.col("run_end")), page_no - 1)
    )
    if metrics["detours"]:
        has_detour = F.col("has_detour").eqNullSafe(True)
        annotated = annotated.filter(~has_detour).unionByName(
            _propagate_hops(materialize(annotated.filter(has_detour)))
        )
    return annotated.select(*pages.columns, "hops")


def _url_node_key(url_col: str) -> Column:
    return F.struct(*CRAWL_KEY, F.col(url_col).alias("url"))


def _find_sequential_prefixes(pages: DataFrame) -> DataFrame:
    """Find where the sequential prefix ends for each crawl that has a page 1.

    `run_end` is the first page that doesn't link only to the next one. `has_detour` is true if it links to a page
    outside the prefix.
    """
    page_no = F.col("page_no")
    min_target = F.col("lowest")
    max_target = F.col("highest")
    targets = pages.groupBy(*CRAWL_KEY, F.col("url").alias("next_url")).agg(
        F.min(page_no).alias("lowest"), F.max(page_no).alias("highest")
    )
    is_sequential = min_target.eqNullSafe(page_no.cast("bigint") + 1) & (
        max_target == min_target
    )
    has_detour = min_target.isNotNull() & ((min_target < 1) | (max_target > page_no))
    prefix_end = F.when(
        ~is_sequential,
        F.struct(page_no.alias("run_end"), has_detour.alias("has_detour")),
    )
    return (
        lookup_join(pages.filter(page_no >= 1), targets, [*CRAWL_KEY, "next_url"])
        .groupBy(*CRAWL_KEY)
        .agg(F.min(page_no).alias("first_page"), F.min(prefix_end).alias("stop"))
        .filter(F.col("first_page") == 1)
        .select(*CRAWL_KEY, "stop.*")
    )


def _propagate_hops(pages: DataFrame) -> DataFrame:
    """Propagate `hops` beyond the sequential prefix. URLs are the nodes, so each page is a single edge."""
    pages_with_next = pages.filter(F.col("next_url").isNotNull())
    edges = pages_with_next.filter(F.col("hops").isNull()).select(
        _url_node_key("url").alias("source"), _url_node_key("next_url").alias("target")
    )
    start_nodes = pages_with_next.filter(F.col("page_no") == F.col("run_end")).select(
        _url_node_key("next_url").alias("node"), (F.col("hops") + 1).alias("hops")
    )
    distances = shortest_hops(edges, start_nodes).select(
        "node.*", F.col("hops").cast("int").alias("detour_hops")
    )
    joined = lookup_join(pages, distances, [*CRAWL_KEY, "url"])
    return joined.withColumn("hops", F.coalesce("hops", "detour_hops")).drop(
        "detour_hops"
    )
