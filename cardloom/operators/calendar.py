"""Operators on a table's run dates. There is at most one per calendar day, so they are safe to collect or broadcast."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.operators.joins import create_small_df


def run_dates(df: DataFrame) -> list[date]:
    """Return the distinct `run_date` values, oldest first."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def count_rows_per_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each `run_date`, oldest first."""
    return dict(sorted(df.groupBy("run_date").count().collect()))


def latest_run_date(df: DataFrame) -> Column:
    """Return the latest `run_date` as a scalar subquery that Spark pushes down to the scan it filters."""
    return df.agg(F.max("run_date")).scalar()


def diff_consecutive_days(
    df: DataFrame, days: Sequence[date], keys: Sequence[str], value: Column
) -> DataFrame:
    """Return `keys`, `run_date`, `prev_date`, `old` and `new` wherever `value` differs from the previous day in `days`.

    `df` must have at most one row per key and day. `old` or `new` is null when the key is missing on that day. On
    the first day every key is new, and `prev_date` is null.
    """
    window = Window.partitionBy(*keys).orderBy("run_date")
    df = df.select(*keys, "run_date", value.alias("value"))
    value = F.col("value")
    day = F.col("run_date")
    prev_day = F.col("prev_date")
    next_day = F.col("next_date")

    def build_change(
        run_date: Column, prev_date: Column, old: Column, new: Column
    ) -> Column:
        return F.struct(
            run_date.alias("run_date"),
            prev_date.alias("prev_date"),
            old.alias("old"),
            new.alias("new"),
        )

    upsert = build_change(
        day,
        prev_day,
        F.when(F.lag(day).over(window) == prev_day, F.lag(value).over(window)),
        value,
    )
    deletion = F.when(
        ~F.lead(day).over(window).eqNullSafe(next_day),
        build_change(next_day, day, value, F.lit(None)),
    )
    transitions = _with_adjacent_dates(df, days).select(
        *keys, upsert.alias("arrival"), deletion.alias("departure")
    )
    changes = transitions.select(*keys, F.inline(F.array("arrival", "departure")))
    return changes.filter(day.isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))


def collapse_to_day_ranges(
    df: DataFrame, days: Sequence[date], keys: Sequence[str]
) -> DataFrame:
    """Return `keys`, `first_day` and `last_day` for each range of consecutive days per key, as indices into `days`."""

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            "seen",
            lambda day_no, index: ~F.get("seen", index + offset).eqNullSafe(
                day_no + offset
            ),
        )

    indexed = df.join(_build_day_index(df.sparkSession, days), "run_date")
    days_by_key = indexed.groupBy(*keys).agg(
        F.sort_array(F.collect_set("day_no")).alias("seen")
    )
    return days_by_key.select(
        *keys,
        F.inline(F.arrays_zip(find_boundaries(-1), find_boundaries(1))).alias(
            "first_day", "last_day"
        )
    )


def explode_day_ranges(day_ranges: DataFrame, days: Sequence[date]) -> DataFrame:
    """Expand each range to one row per `run_date`, without a shuffle. The inverse of `collapse_to_day_ranges`."""
    exploded = day_ranges.withColumn(
        "day_no", F.explode(F.sequence("first_day", "last_day"))
    )
    return exploded.join(
        _build_day_index(day_ranges.sparkSession, days), "day_no"
    ).drop("day_no", "first_day", "last_day")


def _build_day_index(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    return F.broadcast(
        create_small_df(spark, enumerate(days), "day_no int, run_date date")
    )


def _with_adjacent_dates(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add `prev_date` and `next_date`: the entries of `days` before and after the row's `run_date`."""
    adjacent_dates = zip(days, [None, *days], [*days[1:], None])
    calendar = create_small_df(
        df.sparkSession, adjacent_dates, "run_date date, prev_date date, next_date date"
    )
    return df.join(F.broadcast(calendar), "run_date")
