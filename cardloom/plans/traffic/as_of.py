"""Point-in-time replay of logged requests against the collection snapshot served at request time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.dates import to_microseconds
from cardloom.operators.calendar import run_dates
from cardloom.operators.hits import flag_top_hit_candidates
from cardloom.operators.joins import lookup_join
from cardloom.operators.matching import Searches, prepare_searches
from cardloom.operators.ranking import top_per_group
from cardloom.operators.requests import deduplicate_requests
from cardloom.operators.reshape import (
    fill_null_strings,
    explode_records,
    select_nested_fields,
)
from cardloom.schemas import HITS_PER_SEARCH, SEARCHED_FIELDS
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize, materialize_with_metrics

# Time of day (UTC) at which the daily export replaces the collection.
EXPORT_TIME = timedelta(hours=18, minutes=56)
_FIELDS = ("multiverseid", *SEARCHED_FIELDS)


def get_results_as_of(
    requests: DataFrame, cards: DataFrame, export_time: timedelta = EXPORT_TIME
) -> DataFrame:
    """Return each request's `serving_date`, its `n_hits` in that snapshot, and the first 20 hits as `shown_ids`.

    Hits are ordered by name and multiverseid. The collection is empty before the first export. `n_hits` and
    `shown_ids` are null for missing or malformed text. Only snapshots that served a request are searched.
    """
    cutoff_day = F.floor(
        (F.unix_micros("requested_at") - to_microseconds(export_time))
        / to_microseconds(timedelta(days=1))
    )
    days = F.lit(run_dates(cards)).cast("array<date>")
    serving_date = F.array_max(
        F.filter(days, lambda day: F.unix_date(day) <= cutoff_day)
    )
    dated_requests = deduplicate_requests(
        requests.withColumn("run_date", serving_date), "search_text", "run_date"
    )
    dated_requests, metrics = materialize_with_metrics(
        dated_requests, days=F.collect_set("run_date")
    )

    searches = prepare_searches(dated_requests)
    results = _compute_daily_results(
        searches, cards.filter(F.col("run_date").isin(metrics["days"]))
    )
    has_valid_pattern = F.col("pattern_id").isNotNull()
    return lookup_join(
        searches.identify(dated_requests), results, ["pattern_id", "run_date"]
    ).select(
        "request_id",
        F.col("run_date").alias("serving_date"),
        F.when(has_valid_pattern, F.zeroifnull("n_hits")).alias("n_hits"),
        F.when(has_valid_pattern, F.coalesce("shown_ids", F.array())).alias(
            "shown_ids"
        ),
    )


def search_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log against the daily exports, falling back to raw pages for days without final cards."""
    final_cards = read_table(spark, data_dir, "final_cards").select(
        "run_date", *_FIELDS
    )
    raw_pages = read_table(spark, data_dir, "raw_pages").filter(
        ~F.col("run_date").isin(run_dates(final_cards))
    )
    raw_cards = fill_null_strings(
        explode_records(
            raw_pages.select("run_date", select_nested_fields("cards", _FIELDS))
        )
    )
    return get_results_as_of(
        read_table(spark, data_dir, "search_requests"),
        final_cards.union(raw_cards.select(final_cards.columns)),
    )


def _compute_daily_results(searches: Searches, cards: DataFrame) -> DataFrame:
    keys = ["pattern_id", "run_date"]
    candidate = F.when(F.col("may_be_shown"), F.struct("name", "multiverseid")).alias(
        "shown"
    )
    hit_counts = materialize(
        flag_top_hit_candidates(searches, cards, "name", ["run_date"])
        .groupBy(*keys, candidate)
        .count()
    )
    top_hits = top_per_group(
        hit_counts.dropna(subset="shown"), keys, ["shown"], HITS_PER_SEARCH, "place"
    )
    repeated_ids = F.array_repeat(
        "shown.multiverseid", F.least("count", F.lit(HITS_PER_SEARCH)).cast("int")
    )
    ranked_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", repeated_ids.alias("ids"))))[
            "ids"
        ]
    )
    hit_lists = top_hits.groupBy(*keys).agg(
        F.slice(ranked_ids, 1, HITS_PER_SEARCH).alias("shown_ids")
    )
    return (
        hit_counts.groupBy(*keys)
        .agg(F.sum("count").alias("n_hits"))
        .join(hit_lists, keys)
    )
