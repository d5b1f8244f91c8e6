"""Scratch space in the shared folder named by `spark.checkpoint.dir`, where it outlives any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardloom.storage.files import Location

# All keys in a bucket are read by a single task, so use extra buckets to reduce hash collisions.
_BUCKETS_PER_PARTITION = 4
# Predicate pushdown skips whole Parquet pages, so small pages let it read a few adjacent rows from a large file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
_scoped_workspaces: ContextVar[list["Workspace"] | None] = ContextVar(
    "scoped_workspaces", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory. If unset, fall back to a temporary one in local mode only."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cardloom-"))
        path = context.getCheckpointDir()
    return Location(spark, path)


class Workspace:
    """A temporary directory owned by this run and deleted when the application exits.

    It is created under `parent` (default: the checkpoint directory). The library deletes files only in workspaces.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, parent: Location | None = None
    ):
        self.root = (
            (parent or get_checkpoint_dir(spark))
            / f"cardloom-{purpose}-{uuid.uuid4().hex}"
        ).qualified()
        self.root.make_folder()
        self.root._file_system.deleteOnExit(self.root._hadoop_path)

    def remove(self, location: Location) -> None:
        """Recursively delete a path inside this workspace. Raises ValueError for any other path."""
        location = location.qualified()
        if not f"{location.path}/".startswith(f"{self.root.path}/"):
            raise ValueError(f"{location.path} was not made by this run")
        location._file_system.delete(location._hadoop_path, True)

    def close(self) -> None:
        self.remove(self.root)
        self.root._file_system.cancelDeleteOnExit(self.root._hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables materialized inside the block. Intended for jobs that write their own output."""
    workspaces: list[Workspace] = []
    token = _scoped_workspaces.set(workspaces)
    try:
        yield
    finally:
        _scoped_workspaces.reset(token)
        for workspace in workspaces:
            workspace.close()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back in `spark` (default: the DataFrame's own session).

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = _new_table_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets that `materialize_bucketed` writes."""
    target_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so grouping by it needs no shuffle. Input partitions should have few keys.

    Spark reads bucketing metadata only from its catalog, so the table stays registered until it has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"cardloom_{uuid.uuid4().hex}"
    writer = rows.write.options(**_SMALL_PAGE_OPTIONS).bucketBy(
        bucket_count(spark), key
    )
    writer.saveAsTable(table_name, "parquet", path=_new_table_path(spark))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    rows: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows`, collecting the row count ('rows') and the given aggregate metrics in the same pass."""
    observation = Observation()
    metrics = {"rows": F.count("*"), **metrics}
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        spark,
    )
    return materialized_df, observation.get


def _new_table_path(spark: SparkSession) -> str:
    workspace = Workspace(spark, "table")
    if (scope := _scoped_workspaces.get()) is not None:
        scope.append(workspace)
    return (workspace.root / "rows").path
