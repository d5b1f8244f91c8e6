"""Reports on pagination links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.headers import extract_link_target
from cardloom.operators.crawls import follow_links
from cardloom.operators.joins import lookup_join
from cardloom.schemas import CRAWL_KEY, PAGE_KEY
from cardloom.sources.tables import read_table

RELATIONS = ("next", "prev", "first", "last")


def extract_paging_links(responses: DataFrame) -> DataFrame:
    """Extract each response's four pagination links and set `is_end` when there is no `next` link."""
    url_cols = (
        extract_link_target("link", relation).alias(f"{relation}_url")
        for relation in RELATIONS
    )
    return responses.select("response_id", *url_cols).withColumn(
        "is_end", F.col("next_url").isNull()
    )


def classify_link_chains(responses: DataFrame) -> DataFrame:
    """Return each page's hop count from page 1 and its outcome: unreached, end, dangling, loop or continues."""
    pages = follow_links(responses)
    targets = pages.groupBy(*CRAWL_KEY, F.col("url").alias("next_url")).agg(
        F.min("hops").alias("target_hops")
    )
    outcome = (
        F.when(F.col("hops").isNull(), "unreached")
        .when(F.col("next_url").isNull(), "end")
        .when(F.col("target_hops").isNull(), "dangling")
        .when(F.col("target_hops") <= F.col("hops"), "loop")
        .otherwise("continues")
    )
    return lookup_join(pages, targets, [*CRAWL_KEY, "next_url"]).select(
        *PAGE_KEY, "hops", outcome.alias("outcome")
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next, previous, first and last links of every response."""
    return extract_paging_links(read_table(spark, data_dir, "api_responses"))


def link_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each crawl's link chain ends, breaks or loops, and which pages are unreachable."""
    return classify_link_chains(read_table(spark, data_dir, "api_responses"))
