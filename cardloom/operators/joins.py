"""Join and row expansion helpers for heavily skewed keys."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_PUSHED_KEYS = 1000
SIEVE_WORDS = 2**21


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup` to `rows` using a null-safe join on `keys`.

    Spark broadcasts `lookup` if it is small enough, and otherwise splits skewed partitions across tasks.
    It can't split a join that reuses the partitioning of an upstream aggregate, so a plain join to per-key
    totals can bottleneck on one task. Null-safe keys always force a separate shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def prune_by_join_keys(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Prefilter `rows` for an inner join with `other` on the integer column `key`.

    If `other` has few distinct keys, they are pushed down as a filter so the scan skips most of a sorted table.
    """
    keys = [
        str(row[key])
        for row in other.select(key).dropna().distinct().take(MAX_PUSHED_KEYS + 1)
    ]
    if len(keys) > MAX_PUSHED_KEYS:
        return rows
    return rows.where(f"{key} IN ({', '.join(keys)})") if keys else rows.limit(0)


def prefilter_by_bitmap(
    rows: DataFrame, other: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Drop most rows whose 64-bit hash `key` is absent from `other`, so a later join doesn't shuffle them.

    Only a bitmap of at most `SIEVE_WORDS` 64-bit words is broadcast, regardless of the size of `other`.
    With "left_anti", return the complement instead: rows guaranteed to have no match.
    """
    word_index = F.pmod(F.shiftright(key, 6), F.lit(SIEVE_WORDS))
    bit_index = F.pmod(key, F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.bit_get("_bits", bit_index) == 1),
        how,
    )


def repeated(
    rows: DataFrame, n_copies: Column, total: int, piece: int = 100_000
) -> DataFrame:
    """Replicate each row `n_copies` times, in parallel chunks of `piece`. `total` is the estimated output row count."""
    chunks = rows.where(n_copies > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), n_copies, F.lit(piece)))
    )
    # Set the partition count explicitly so Spark doesn't coalesce them: chunks are tiny until exploded.
    repartitioned = chunks.repartition(1 + total // piece, *chunks.columns)
    copy_index = F.explode(
        F.sequence("_first", F.least(n_copies, F.col("_first") + (piece - 1)))
    )
    return repartitioned.withColumn("_copy", copy_index).select(rows.columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow from a bounded number of rows held on the driver."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
