"""Row numbering and running aggregates for arbitrarily large groups.

A window function processes each group in a single task. These operators split a group into consecutive blocks
that are processed in parallel, and combine only one summary row per block across the group.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.storage.workspace import bucket_count, materialize, materialize_bucketed

# `monotonically_increasing_id` reserves a range of this size per partition and counts up from its start.
_IDS_PER_PARTITION = 2**33


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable sum that is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def min_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def max_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the group's rows that precede the current row in `order`.

    `block` splits the groups and must be non-decreasing in `order`, e.g. a timestamp truncated to the minute.
    Neither `block` nor any key may be null.
    """
    return _aggregate_in_blocks(rows, keys, block, order, F.asc, aggregates)


def over_later_rows(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Like `aggregate_preceding_rows`, but over the rows that follow the current row."""
    return _aggregate_in_blocks(rows, keys, block, order, F.desc, aggregates)


def salted_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally by `order`, salting with the source partition id to spread ties across partitions."""
    salted = rows.withColumn("_origin", F.spark_partition_id())
    return (
        salted.repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )


def assign_sorted_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `block`, which splits the rows into even ranges by `order`, and `serial`, consecutive within each block.

    The range boundaries are sampled, so the result is materialized: a recomputed task could not reproduce them.
    """
    return materialize(_sort_and_tag_blocks(rows, order))


def with_group_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group by `order`, and the `group_size`."""
    with_offsets = _with_block_offsets(
        assign_sorted_blocks(rows, [*keys, *order]), keys
    )
    return with_offsets.select(
        *rows.columns,
        (F.col("serial") + F.col("shift")).alias("position"),
        "group_size",
    )


def paginate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    item: Column,
    page_size: int,
) -> DataFrame:
    """Paginate each group by `order`, returning the keys, 1-based `page_no`, `group_size` and the page's `items`.

    Each page is assembled in the task that reads its starting block. Only a block's leading rows can overflow from
    an earlier block's page, so only those are read twice, and less than one page per block is reshuffled.
    """
    block = F.col("block")
    start_block = F.col("home")
    page_keys = [*keys, "page_no", "group_size"]
    paged_rows = _assign_pages(rows, keys, order, page_size)
    items = F.sort_array(F.collect_list(F.struct("position", item.alias("item"))))[
        "item"
    ]
    page_heads = (
        paged_rows.filter(start_block == block)
        .groupBy(block, *page_keys)
        .agg(items.alias("items"))
    )

    overflow = paged_rows.filter((F.col("serial") < page_size) & (start_block != block))
    reassigned = overflow.withColumn("block", start_block).repartition(
        bucket_count(rows.sparkSession), block
    )
    page_tails = (
        reassigned.groupBy(block, *page_keys).agg(items.alias("rest")).drop(*page_keys)
    )

    # Only a block's last page can be incomplete. Joining on the bucket key alone avoids shuffling the pages.
    remaining_rows = F.col("group_size") - (F.col("page_no") - 1) * page_size
    is_incomplete = F.array_size("items") < F.least(F.lit(page_size), remaining_rows)
    all_items = F.when(is_incomplete, F.concat("items", "rest")).otherwise(
        F.col("items")
    )
    return page_heads.join(page_tails.hint("shuffle_hash"), "block", "left").select(
        *page_keys, all_items.alias("items")
    )


def _assign_pages(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], page_size: int
) -> DataFrame:
    """Materialize rows in blocks and add 0-based `serial`, `position`, `page_no` and `home` (the page's first block)."""
    block = F.col("block")
    serial = F.col("serial")
    rows_before = F.col("rows_before")
    tagged_rows = _sort_and_tag_blocks(rows, [*keys, *order]).withColumn(
        "serial", serial % _IDS_PER_PARTITION
    )
    has_page_start = rows_before + F.pmod(-rows_before, F.lit(page_size)) < F.col(
        "rows_through"
    )
    prev_start_block = F.max(F.when(has_page_start, block)).over(
        _preceding_rows_window(keys, [F.asc("block")])
    )
    with_offsets = _with_block_offsets(
        materialize_bucketed(tagged_rows, "block"), keys, last_home=prev_start_block
    )

    position = serial + F.col("shift")
    pages_before = F.call_function("div", position - 1, F.lit(page_size))
    start_block = F.when(
        pages_before * page_size < rows_before, F.col("last_home")
    ).otherwise(block)
    return with_offsets.withColumns(
        {"position": position, "page_no": pages_before + 1, "home": start_block}
    )


def _sort_and_tag_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    tag_columns = {
        "block": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return salted_sort(rows, order).withColumns(tag_columns)


def _with_block_offsets(
    materialized: DataFrame, keys: Sequence[str], **block_columns: Column
) -> DataFrame:
    """Add `shift` (the offset from serial to position), `group_size`, and row counts before and through each block.

    `block_columns` are also added. They can reference those columns and are evaluated once per group and block.
    """
    block_stats = materialized.groupBy(*keys, "block").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    rows_before = F.zeroifnull(
        F.sum("size").over(_preceding_rows_window(keys, [F.asc("block")]))
    )
    offsets = block_stats.select(
        *keys,
        "block",
        (rows_before + 1 - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy(*keys)).alias("group_size"),
        rows_before.alias("rows_before"),
        (rows_before + F.col("size")).alias("rows_through"),
    )
    return lookup_join(
        materialized, materialize(offsets.withColumns(block_columns)), [*keys, "block"]
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    direction: Callable[[str], Column],
    aggregates: dict[str, MergeableAggregate],
) -> DataFrame:
    rows = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    in_block_window = _preceding_rows_window(
        block_keys, [direction(name) for name in order]
    )
    cross_block_window = _preceding_rows_window(keys, [direction("_block")])
    carry_names = {name: f"_carried_{name}" for name in aggregates}

    block_totals = rows.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_totals = block_totals.select(
        *block_keys,
        *(
            agg.aggregate(F.col(name)).over(cross_block_window).alias(carry_names[name])
            for name, agg in aggregates.items()
        ),
    )
    partials = rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(in_block_window)
            for name, agg in aggregates.items()
        }
    )
    combined = {
        name: agg.combine(F.col(name), F.col(carry_names[name]))
        for name, agg in aggregates.items()
    }
    return (
        partials.join(carry_totals, block_keys, "left")
        .withColumns(combined)
        .drop("_block", *carry_names.values())
    )
