"""Initialize a lake from the input tables."""

from pyspark.sql import SparkSession

from cardloom.sources.tables import read_table, table_path
from cardloom.storage.files import Location
from cardloom.storage.lake import Lake
from cardloom.storage.workspace import Workspace


def load_tables(lake: Lake, data_dir: str, *tables: str) -> Lake:
    """Load `raw_pages` into the raw layer, `final_cards` into the final layer, `served_cards` into the collection."""
    for table in tables:
        if table == "served_cards":
            lake.collection.adopt(Location(lake.spark, table_path(data_dir, table)))
        else:
            layer = {"raw_pages": lake.raw, "final_cards": lake.final}[table]
            layer.write(read_table(lake.spark, data_dir, table))
    return lake


def create_scratch_lake(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Create a lake in shared scratch space and load the given tables into it."""
    return load_tables(
        Lake(spark, Workspace(spark, "lake").root.path), data_dir, *tables
    )
