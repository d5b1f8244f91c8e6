"""Tests for the physical plan properties required to scale to large inputs."""

import random
import re
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from cardloom.operators import snapshots
from cardloom.operators.joins import lookup_join, prune_by_join_keys
from cardloom.operators.ordered import paginate, salted_sort
from cardloom.operators.postings import build_posting_lists
from cardloom.operators.reshape import flatten_cards
from cardloom.operators.snapshots import (
    dedupe_daily_cards,
    dedupe_daily_cards_partitioned,
)
from cardloom.plans.catalogue.costs import color_cost_summary
from cardloom.plans.catalogue.history import (
    build_card_versions,
    detect_daily_changes,
    snapshot_diff,
)
from cardloom.plans.daily.chain import layer_counts
from cardloom.plans.formatting.quality import dedupe_final_cards, page_overlaps
from cardloom.plans.ingest.download import read_paged_source
from cardloom.plans.ingest.progress import (
    crawl_completeness,
    download_progress,
    page_plan,
)
from cardloom.plans.loading import create_scratch_lake
from cardloom.plans.search.saved import search_all_matches
from cardloom.plans.search.single import search
from cardloom.plans.traffic import keystrokes
from cardloom.plans.traffic.replay import card_exposure
from cardloom.sources.tables import read_table
from cardloom.streaming.requests import stream_search_traffic, stream_search_visits
from tests.support import DAY_1, DAY_2, assert_same_rows, card, settings, table, values

# Disable auto-broadcast and lower the AQE thresholds so a few megabytes count as a skewed partition.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def plan(capsys):
    def explain_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


@pytest.fixture
def stored_plans(plan, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame a job writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def get_shuffled_columns(*plans: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput (.*)", "".join(plans))


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(200_000, numPartitions=16).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def test_flatten_cards_avoids_shuffles_and_python_udfs(spark, awkward_dir, plan):
    plan_text = plan(
        flatten_cards(create_scratch_lake(spark, awkward_dir, "raw_pages").raw.pages())
    )
    assert not re.search(r"Exchange|Python|StructField\(cmc", plan_text)


def test_layer_counts_aggregates_without_join(spark, awkward_dir, plan):
    plan_text = plan(
        layer_counts(
            create_scratch_lake(
                spark, awkward_dir, "raw_pages", "final_cards", "served_cards"
            )
        )
    )
    assert "Join" not in plan_text and len(get_shuffled_columns(plan_text)) == 2


def test_matching_avoids_shuffles_cross_joins_and_python_udfs(spark, data_dir, plan):
    assert not re.search(
        r"\bExchange|NestedLoop|Cartesian|Python",
        plan(search_all_matches(spark, data_dir)),
    )


def test_indexing_avoids_shuffles(spark, data_dir, plan):
    assert "Exchange" not in plan(
        build_posting_lists(
            read_table(spark, data_dir, "served_cards"), [F.col("text")]
        )
    )


@pytest.mark.parametrize("query", [page_plan, download_progress])
def test_header_reports_do_not_read_payload(spark, data_dir, plan, query):
    assert "payload" not in plan(query(spark, data_dir))


def test_crawl_completeness_does_not_shuffle_payload(spark, data_dir, plan):
    shuffled_columns = get_shuffled_columns(plan(crawl_completeness(spark, data_dir)))
    assert shuffled_columns and not any(
        "payload" in columns for columns in shuffled_columns
    )


def test_scan_prunes_unused_nested_fields(spark, data_dir, plan):
    assert "cards:array<struct<multiverseid:string,name:string>>" in plan(
        page_overlaps(spark, data_dir)
    )


def test_small_join_key_set_is_pushed_down_to_scan(spark, data_dir, plan):
    documents = prune_by_join_keys(
        read_table(spark, data_dir, "served_cards"),
        spark.range(3).toDF("doc_id"),
        "doc_id",
    )
    assert "PushedFilters: [In(doc_id" in plan(documents)


def test_duplicates_are_dropped_before_shuffle(spark, data_dir, plan):
    plan_text = plan(dedupe_daily_cards(read_table(spark, data_dir, "final_cards")))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan_text)


def test_lookup_join_on_aggregate_splits_skewed_partition(spark, skewed, plan):
    with settings(spark, LARGE_DATA_CONFIG):
        joined = (
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max("value", "count")
        )
        joined.collect()
        assert "skew=true" in plan(joined)


def test_salted_sort_spreads_equal_keys_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_CONFIG):
        partition_sizes = values(
            salted_sort(skewed, ["key"]).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_single_search_scans_once_with_constant_pattern(
    spark, large_dir, plan, stored_plans
):
    plan_text = plan(search(read_table(spark, large_dir, "served_cards"), r"\d{4}x"))
    assert "TakeOrderedAndProject" in plan_text and ", [0-9]{4,4}[Xx])" in plan_text
    assert (
        plan_text.count(") Scan parquet") == 1
        and "Exchange" not in plan_text
        and not stored_plans
    )


@pytest.mark.parametrize("query", [snapshot_diff, dedupe_final_cards])
def test_card_texts_are_shuffled_only_once(spark, data_dir, plan, query):
    with settings(spark, LARGE_DATA_CONFIG):
        plan_text = plan(query(spark, data_dir))
    assert sum("text#" in columns for columns in get_shuffled_columns(plan_text)) == 1
    assert not re.search(r"struct\([^)]*text, text#", plan_text)


def test_diff_shuffles_text_only_for_duplicate_cards(spark):
    rows = [card(name, day) for name in "abcdefgh" for day in (DAY_1, DAY_2)] + [
        card("a", text="other")
    ]
    with patch.object(
        snapshots, "first_per_group", wraps=snapshots.first_per_group
    ) as first_per_group_spy:
        assert detect_daily_changes(table(spark, "final_cards", rows)).isEmpty()
    assert (
        values(first_per_group_spy.call_args.args[0], "name", "run_date")
        == [("a", DAY_1)] * 2
    )


def test_history_shuffles_daily_rows_only_to_merge_into_date_ranges(spark, plan):
    rng = random.Random(0)
    days = [DAY_1 + timedelta(days=2 * n) for n in range(12)]
    rows = (
        card(rng.choice("abcdefgh"), rng.choice(days), text=rng.choice("xyyyz"))
        for _ in range(200)
    )
    cards = table(spark, "final_cards", rows)
    assert_same_rows(
        dedupe_daily_cards_partitioned(cards, days).select(cards.columns),
        dedupe_daily_cards(cards),
    )
    first_shuffle, *later_shuffles = get_shuffled_columns(
        plan(build_card_versions(cards, days))
    )
    assert (
        "text#" in first_shuffle
        and later_shuffles
        and all("first_day#" in columns for columns in later_shuffles)
    )


@pytest.mark.parametrize("page_size", [1, 7, 500])
def test_paginate_reshuffles_only_pages_spanning_partitions(spark, plan, page_size):
    df = spark.range(3000, numPartitions=8).select(
        (F.col("id") % 2).alias("key"), (F.col("id") % 101).alias("value")
    )
    shuffle_config = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_config):
        pages = paginate(df, ["key"], ["value"], F.col("value"), page_size)
        local_plan, cross_partition_plan = re.findall(
            r"(?s)ObjectHashAggregate.*?Scan parquet", plan(pages)
        )[:2]
        actual = values(pages)
    assert "Exchange" not in local_plan and "Exchange" in cross_partition_plan
    groups = [sorted(n % 101 for n in range(key, 3000, 2)) for key in range(2)]
    offsets = list(enumerate(range(0, 1500, page_size), 1))
    assert actual == [
        (key, n, 1500, group[i : i + page_size])
        for key, group in enumerate(groups)
        for n, i in offsets
    ]
    assert all(
        catalog_table.isTemporary for catalog_table in spark.catalog.listTables()
    )


def test_paginate_rereads_only_leading_rows_of_each_partition(spark, plan):
    plan_text = plan(
        paginate(
            spark.range(50).withColumn("key", F.col("id") % 2),
            ["key"],
            ["id"],
            F.col("id"),
            7,
        )
    )
    assert re.search(r"PushedFilters: .*LessThan\(serial,7\)", plan_text)
    assert len(get_shuffled_columns(plan_text)) == 1


def test_exposure_sums_matches_without_sort_or_collect(
    spark, awkward_dir, stored_plans
):
    card_exposure(spark, awkward_dir)
    assert "partial_sum(n_requests" in stored_plans[-1] and not re.search(
        "Sort|ObjectHash", stored_plans[-1]
    )


def test_read_paged_source_does_not_shuffle_payload(
    spark, data_dir, plan, stored_plans
):
    shuffled_columns = get_shuffled_columns(
        plan(read_paged_source(spark, data_dir)), *stored_plans
    )
    assert shuffled_columns and not any(
        "payload" in columns for columns in shuffled_columns
    )


def test_cost_summary_reads_two_nested_fields(spark, data_dir, stored_plans):
    color_cost_summary(spark, data_dir)
    assert "cards:array<struct<cmc:double,colors:array<string>>>" in stored_plans[0]


@pytest.mark.parametrize("query", [stream_search_traffic, stream_search_visits])
def test_request_streams_avoid_python_udfs_and_state_store(
    spark, awkward_dir, stored_plans, query
):
    result = query(spark, awkward_dir)
    assert stored_plans and not re.search("Python|Arrow", "".join(stored_plans))
    job_dir = Path(result.inputFiles()[0].removeprefix("file://")).parents[2]
    assert (job_dir / "checkpoint/offsets").exists() and not (
        job_dir / "checkpoint/state"
    ).exists()


def test_single_visitor_burst_is_sorted_across_partitions(spark, skewed):
    requests = skewed.select(
        F.col("key").alias("visitor_id"), F.col("value").alias("request_id")
    )
    requests = requests.withColumn("requested_at", F.timestamp_seconds(F.lit(0)))
    with settings(spark, LARGE_DATA_CONFIG), patch.object(
        keystrokes, "over_later_rows"
    ) as over_later_rows_mock:
        keystrokes.aggregate_later_requests(requests)
    df, keys, partition_col, _ = over_later_rows_mock.call_args.args
    assert max(values(df.groupBy(*keys, partition_col).count(), "count")) < 200_000 / 10
