"""Sharding by weighted rendezvous hashing, using only built-in DataFrame functions.

Each shard is scored by hashing the record's key with the shard id, and the highest-scoring shard is selected. Records
are thus assigned independently, and adding a shard moves only a proportional share of them, all to the new shard.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.operators.ordered import with_group_position, salted_sort

ShardSpec = int | Mapping[int, float]


def rendezvous_shard(key: Column, shards: ShardSpec) -> Column:
    """Return the shard id for `key`.

    `shards` is either a count of equally weighted shards numbered from 0, or a mapping of shard id to weight.

    Shards receive keys in proportion to their weight, and none at weight 0. The key is hashed as a string, so widening
    its type does not change assignments. Null is treated like any other key. Ties go to the higher shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError(
            "shards need weights that are not negative, and one that is positive"
        )

    def score_shard(shard: int) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (F.log(uniform) / float(weights[shard])).alias("draw"),
            F.lit(shard).alias("shard"),
        )

    return F.array_max(
        F.array(*(score_shard(shard) for shard in weights if weights[shard]))
    )["shard"]


def assign_shards(df: DataFrame, key: str, shards: ShardSpec) -> DataFrame:
    """Add `shard` and `slot` (a consecutive zero-based index within the shard), overwriting them if present.

    Slots are ordered by key hash, which deterministically interleaves sources within a shard. They are computed in
    parallel blocks to avoid processing a whole shard in one task. Rows with the same key, including null, share a
    shard and get adjacent slots in unspecified order. Empty input returns an empty DataFrame.
    """
    ranked = with_group_position(
        _with_shard_keys(df.drop("shard", "slot"), df[key], shards),
        ["shard"],
        ["mixed", "key"],
    )
    return ranked.select("row.*", "shard", (F.col("position") - 1).alias("slot"))


def find_moved_rows(
    df: DataFrame, key: str, old_shards: ShardSpec, new_shards: ShardSpec
) -> DataFrame:
    """Return the rows reassigned by resharding, with `old_shard` and `shard`. No shuffle is needed."""
    shard_cols = {
        "old_shard": rendezvous_shard(df[key], old_shards),
        "shard": rendezvous_shard(df[key], new_shards),
    }
    return df.withColumns(shard_cols).filter(F.col("old_shard") != F.col("shard"))


def write_shards(df: DataFrame, key: str, shards: ShardSpec, path: str) -> None:
    """Write a new Parquet table partitioned by shard. A shard's files, read in name order, yield rows in slot order."""
    sorted_df = salted_sort(
        _with_shard_keys(df.drop("shard"), df[key], shards), ["shard", "mixed", "key"]
    )
    sorted_df.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def _with_shard_keys(df: DataFrame, key: Column, shards: ShardSpec) -> DataFrame:
    return df.select(
        F.struct("*").alias("row"),
        rendezvous_shard(key, shards).alias("shard"),
        F.xxhash64(key.cast("string")).alias("mixed"),
        key.alias("key"),
    )
