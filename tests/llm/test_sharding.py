"""Test rendezvous sharding: balance, minimal data movement, contiguous slots and output files."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardloom.llm.queries import document_shards
from cardloom.llm.sharding import (
    assign_shards,
    find_moved_rows,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpus import documents, uses_python_udf, with_conflicting_columns
from tests.support import read_table_rows, values


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == sorted(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = rendezvous_shard(F.col("id"), {0: 1, 1: 3, 2: 0, 7: 4})
    counts = dict(values(spark.range(80_000).groupBy(shard.alias("shard")).count()))
    assert counts == pytest.approx({0: 10_000, 1: 30_000, 7: 40_000}, rel=0.03)


def test_resharding_only_moves_rows_to_added_or_from_removed_shard(spark):
    df = spark.range(34_000)
    target_shards = values(find_moved_rows(df, "id", 16, 17), "shard")
    assert set(target_shards) == {16} and len(target_shards) == pytest.approx(
        2000, rel=0.1
    )
    assert set(values(find_moved_rows(df, "id", 3, {0: 1, 2: 1}), "old_shard")) == {1}


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: 1, 1: -1}])
def test_rejects_invalid_shard_count_or_weights(shards):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), shards)


def test_handles_edge_case_rows_and_hot_key(spark):
    rows = (
        [(7, "copy")] * 300
        + [(None, None), (None, ""), (8, "x" * 3_000_000)]
        + [(n, "t") for n in range(10, 600)]
    )
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "slot", F.lit("old")
    )
    sharded_df = assign_shards(docs, "doc_id", 5)
    assert sorted(sharded_df.columns) == sorted([*docs.columns, "shard"])
    assert Counter(values(sharded_df, "doc_id", "text")) == Counter(rows)
    assert_contiguous_slots(values(sharded_df, "shard", "slot"))
    assert len(set(values(sharded_df, "doc_id", "shard"))) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert assign_shards(documents(spark, []), "doc_id", 5).isEmpty()


def test_writes_rows_in_slot_order(spark, tmp_path):
    df = spark.range(0, 500, numPartitions=3)
    write_shards(df, "id", 4, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        key for path in files for key in pq.read_table(path)["id"].to_pylist()
    ]
    assert written_ids == [
        key
        for _, _, key in values(
            assign_shards(df.repartition(7), "id", 4), "shard", "slot", "id"
        )
    ]


def test_shards_corpus_without_python_udf(spark, data_dir):
    sharded_df = document_shards(spark, data_dir)
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(data_dir, "documents")
    ]
    assert values(sharded_df, "doc_id", "size", "text_crc32") == sorted(
        (n, len(t) + 1, zlib.crc32(t)) for n, t in texts
    )
    assert_contiguous_slots(values(sharded_df, "shard", "slot"))
    assert set(values(sharded_df.filter("shard != grown_shard"), "grown_shard")) == {16}
    assert not uses_python_udf(sharded_df)
