"""A columnar copy of the final layer, for analyses that read many days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cardloom.functions.dates import DATE_PART_FORMATS, date_parts
from cardloom.functions.text import fingerprint
from cardloom.plans.loading import create_scratch_lake
from cardloom.schemas import CARD_FIELDS, FINAL_CARD, make_struct
from cardloom.storage.lake import Lake

# Declare the date partition columns as strings; type inference would read month '01' as 1.
_ARCHIVE_SCHEMA = StructType(
    [*FINAL_CARD, *make_struct(**dict.fromkeys(DATE_PART_FORMATS, StringType()))]
)


def archive_days(lake: Lake, days: Sequence[date] | None = None) -> None:
    """Copy `days` (default: all) from the final layer to `archive`, overwriting their year/month/day partitions."""
    days = lake.final.days() if days is None else days
    root = lake.root / "archive"
    observation = Observation()
    cards = lake.final.cards(days)
    dated_cards = cards.observe(
        observation, F.collect_set("run_date").alias("days")
    ).withColumns(date_parts(F.col("run_date")))
    writer = (
        dated_cards.select(_ARCHIVE_SCHEMA.names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*DATE_PART_FORMATS).parquet(root.path)

    # Dynamic partition overwrite skips days with no rows, so overwrite those partitions explicitly by path.
    for day in set(days) - set(observation.get["days"]):
        path_parts = (
            f"{name}={value}"
            for name, value in zip(DATE_PART_FORMATS, day.isoformat().split("-"))
        )
        cards.select(*CARD_FIELDS).limit(0).write.mode("overwrite").parquet(
            (root / "/".join(path_parts)).path
        )


def read_archive(lake: Lake) -> DataFrame:
    """Read the archived cards. Filters on `run_year`, `run_month` and `run_day` enable partition pruning."""
    return lake.spark.read.schema(_ARCHIVE_SCHEMA).parquet((lake.root / "archive").path)


def compact_final_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the final layer, then count each archived day's rows, distinct rows and characters."""
    lake = create_scratch_lake(spark, data_dir, "final_cards")
    archive_days(lake)
    return (
        read_archive(lake)
        .groupBy(*DATE_PART_FORMATS)
        .agg(
            F.count("*").alias("n_cards"),
            F.count_distinct(fingerprint(*CARD_FIELDS)).alias("n_distinct"),
            F.sum(sum(map(F.length, CARD_FIELDS))).alias("n_chars"),
        )
    )
