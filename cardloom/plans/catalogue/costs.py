"""Card cost statistics by colour, computed from raw fields that the format job drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.operators.ordered import (
    assign_sorted_blocks,
    aggregate_preceding_rows,
    sum_aggregate,
)
from cardloom.schemas import LIST_SEPARATOR
from cardloom.sources.tables import table_path

_GROUP_KEYS = ("run_date", "is_total", "color_set")
# A null check on the card struct prevents nested schema pruning, so the read schema lists only the required fields.
_COST_PAGES_SCHEMA = (
    "run_date date, cards array<struct<cmc: double, colors: array<string>>>"
)


def summarize_costs_by_color(pages: DataFrame) -> DataFrame:
    """Compute card counts and the mean and exact median cost per day and colour set, plus daily totals.

    The median is computed from a cost histogram, so no task has to hold all of a group's values in memory.
    """
    histogram = assign_sorted_blocks(_cost_histogram(pages), [*_GROUP_KEYS, "cost"])
    n_costed = F.col("n_costed")
    weight = F.col("weight")
    totals = histogram.groupBy(*_GROUP_KEYS).agg(F.sum(weight).alias("n_costed"))
    cumulative = aggregate_preceding_rows(
        histogram,
        _GROUP_KEYS,
        F.col("block"),
        ["cost"],
        n_cheaper=sum_aggregate(weight),
    )

    def cost_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("n_cheaper") + 1, F.col("n_cheaper") + weight),
                F.col("cost"),
            )
        )

    median_low = cost_at_rank(F.shiftright(n_costed + 1, 1))
    median_high = cost_at_rank(F.shiftright(n_costed, 1) + 1)
    return (
        lookup_join(cumulative, totals, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("count").alias("n_cards"),
            F.sum(weight).alias("n_costed"),
            F.try_divide(F.sum(F.col("cost") * weight), F.sum(weight)).alias(
                "mean_cmc"
            ),
            (median_low / 2 + median_high / 2).alias("median_cmc"),
        )
    )


def color_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median cost per day and colour combination in the raw layer, with daily totals."""
    return summarize_costs_by_color(
        spark.read.schema(_COST_PAGES_SCHEMA).parquet(table_path(data_dir, "raw_pages"))
    )


def _cost_histogram(pages: DataFrame) -> DataFrame:
    """Return the card `count` per group and cost. Missing or non-finite costs become null with a `weight` of 0."""
    cards = pages.select("run_date", F.explode("cards").alias("card")).filter(
        F.col("card").isNotNull()
    )
    color_set = F.concat_ws(
        LIST_SEPARATOR, F.sort_array(F.array_distinct("card.colors"))
    )
    cost = F.when(F.abs("card.cmc") < float("inf"), F.col("card.cmc"))
    return (
        cards.select("run_date", color_set.alias("color_set"), cost.alias("cost"))
        .groupingSets(
            [("run_date", "color_set", "cost"), ("run_date", "cost")],
            "run_date",
            "color_set",
            "cost",
        )
        .count()
        .withColumn("is_total", F.col("color_set").isNull())
        .withColumn(
            "weight", F.when(F.col("cost").isNull(), 0).otherwise(F.col("count"))
        )
        .na.fill({"color_set": ""})
    )
