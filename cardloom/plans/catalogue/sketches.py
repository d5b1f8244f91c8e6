"""Approximate distinct counts for any date range, using HyperLogLog sketches instead of rescanning the cards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import null_if_empty
from cardloom.sources.tables import read_table
from cardloom.storage.files import Location
from cardloom.storage.versioned import VersionedTable
from cardloom.storage.workspace import Workspace

# 2^15 HyperLogLog registers: about 32 KB per sketch and a standard error of 0.6%.
_PRECISION = 15
_SKETCH_COLUMNS = {"names": "name", "artists": "artist", "ids": "multiverseid"}


class DaySketches(VersionedTable):
    """Table of daily row counts and mergeable HyperLogLog sketches of names, artists and ids."""

    def __init__(self, root: Location):
        super().__init__(
            root,
            "run_date date, n_rows bigint, names binary, artists binary, ids binary",
            ["run_date"],
        )

    def summarize(self, cards: DataFrame) -> None:
        """Upsert the row count and sketches for each day in `cards`."""
        sketches = (
            F.hll_sketch_agg(null_if_empty(field), _PRECISION).alias(name)
            for name, field in _SKETCH_COLUMNS.items()
        )
        self.upsert(
            cards.groupBy("run_date").agg(F.count("*").alias("n_rows"), *sketches)
        )

    def by_day(self) -> DataFrame:
        estimates = (
            F.hll_sketch_estimate(name).alias(f"est_{name}") for name in _SKETCH_COLUMNS
        )
        return self.read().select("run_date", "n_rows", *estimates)

    def over(self, start_date: date = date.min, end_date: date = date.max) -> DataFrame:
        """Return one row with the row count and distinct estimates from `start_date` to `end_date`, inclusive."""
        estimates = (
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"est_{name}")
            for name in _SKETCH_COLUMNS
        )
        sketches = self.read().filter(
            F.col("run_date").between(start_date.isoformat(), end_date.isoformat())
        )
        return sketches.agg(F.zeroifnull(F.sum("n_rows")).alias("n_rows"), *estimates)


def approx_distinct_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct names, artists and ids in the final layer, per day and overall (labelled 'all')."""
    sketches = DaySketches(Workspace(spark, "sketches").root)
    sketches.summarize(read_table(spark, data_dir, "final_cards"))
    estimates = sketches.by_day().unionByName(sketches.over(), allowMissingColumns=True)
    label = F.coalesce(F.col("run_date").cast("string"), F.lit("all"))
    return estimates.select(label.alias("day_label"), *estimates.columns[1:])
