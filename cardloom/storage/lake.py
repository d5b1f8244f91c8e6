"""Data lake directory layout for one catalogue."""

from pyspark.sql import SparkSession

from cardloom.schemas import make_struct
from cardloom.sources.tables import table_path
from cardloom.storage.collection import Collection
from cardloom.storage.files import Location
from cardloom.storage.layers import FinalLayer, RawLayer
from cardloom.storage.versioned import COMMIT_LOG_DIR, VersionedTable


class Lake:
    """A data lake with `raw/YYYY/MM/DD`, `final/YYYY/MM/DD`, `collection` and the live response log under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.responses = Location(spark, table_path(root, "api_responses"))
        self.raw = RawLayer(self.root / "raw")
        self.final = FinalLayer(self.root / "final")
        self.collection = Collection(self.root / "collection")

    def superseded(self) -> list[Location]:
        """List backups of overwritten partitions, old table versions and staging directories of past batches."""
        commit_logs = self.root.glob(f"{{*,streams/*/*}}/{COMMIT_LOG_DIR}")
        old_version_dirs = [
            directory
            for commit_log in commit_logs
            for directory in VersionedTable(
                commit_log.parent, make_struct()
            ).superseded()
        ]
        staging_dirs = sorted(
            self.root.glob("streams/format/staging/*"),
            key=lambda directory: int(directory.name),
        )
        return [
            *self.raw.superseded(),
            *self.final.superseded(),
            *old_version_dirs,
            *staging_dirs[:-1],
        ]
