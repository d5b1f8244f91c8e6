"""Reclaim storage by deleting expired daily partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.dates import partition_path
from cardloom.plans.loading import load_tables
from cardloom.storage.files import Location
from cardloom.storage.lake import Lake
from cardloom.storage.layers import DatePartitionedLayer
from cardloom.storage.workspace import Workspace, materialize

RETENTION_DAYS = 7


def find_expired_folders(
    layers: Sequence[DatePartitionedLayer], keep_days: int = RETENTION_DAYS
) -> list[Location]:
    """Return partition folders at least `keep_days` older than the latest day across all layers.

    Each layer's latest partition is always retained so that a stalled pipeline can resume from it.
    """
    layer_days = [(layer, layer.days()) for layer in layers]
    latest_day = max((day for _, days in layer_days for day in days), default=None)
    return [
        layer.folder(day)
        for layer, days in layer_days
        for day in days[:-1]
        if (latest_day - day).days >= keep_days
    ]


def expire_days(
    workspace: Workspace,
    layers: Sequence[DatePartitionedLayer],
    keep_days: int = RETENTION_DAYS,
) -> list[Location]:
    """Delete expired partitions from layers that this run created in `workspace`, and return their locations.

    Other layers are rejected. For those, pass the result of `find_expired_folders` to the system that manages
    their storage.
    """
    expired_folders = find_expired_folders(layers, keep_days)
    for folder in expired_folders:
        workspace.remove(folder)
    return expired_folders


def expire_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-week retention to the raw and final layers, and count each partition's rows before and after."""
    workspace = Workspace(spark, "lake")
    lake = load_tables(
        Lake(spark, workspace.root.path), data_dir, "raw_pages", "final_cards"
    )
    counts_before = materialize(_count_rows_per_folder(lake, "rows_before"))
    expire_days(workspace, [lake.raw, lake.final])
    return counts_before.join(
        _count_rows_per_folder(lake, "rows_after"), ["layer", "run_date"], "left"
    ).select(
        "layer",
        "run_date",
        partition_path(F.col("layer"), F.col("run_date")).alias("folder"),
        "rows_before",
        F.col("rows_after").isNotNull().alias("kept"),
        F.zeroifnull("rows_after").alias("rows_after"),
    )


def _count_rows_per_folder(lake: Lake, count_col: str) -> DataFrame:
    raw_counts = lake.raw.row_counts(count_col)
    final_counts = lake.final.row_counts(count_col)
    return raw_counts.withColumn("layer", F.lit("raw")).union(
        final_counts.withColumn("layer", F.lit("final"))
    )
