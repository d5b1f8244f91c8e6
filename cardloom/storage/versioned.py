"""A versioned Parquet table with atomic commits."""

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cardloom.operators.joins import lookup_join, create_small_df
from cardloom.operators.ranking import first_per_group
from cardloom.storage.files import CommitLog, Location

# Pending upserts are compacted together once this many accumulate, which keeps reads cheap. The whole table is
# rewritten only when their size reaches this fraction of the base data.
MAX_PENDING_UPSERTS = 16
MAX_PENDING_SHARE = 0.25
# Once there are this many base directories, an append compacts the most recent ones.
MAX_APPENDED_FOLDERS = 16

COMMIT_LOG_DIR = "_versions"
_DELETED = "_deleted"


class Version(NamedTuple):
    """A table snapshot: its base directories, the upsert directories applied on top, and commit metadata."""

    number: int
    base: list[str]
    upserts: list[str]
    notes: dict[str, Any]


class VersionedTable:
    """A merge-on-read table. Each write creates a new directory, and a commit log lists those in the current version.

    Readers always see a consistent snapshot, an interrupted write has no effect, and the cost of an upsert is
    proportional to its own size. Keyword arguments to a write are committed with it as metadata and exposed
    through `notes`. Only one writer at a time is supported. `divided_by` lists the partition columns; filters
    on them benefit from partition pruning.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType | str,
        key: Sequence[str] = (),
        divided_by: Sequence[str] = (),
    ):
        self.root = root
        self.spark = root.spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.divided_by = list(divided_by)
        self._journal = CommitLog(root / COMMIT_LOG_DIR)

    @property
    def notes(self) -> dict[str, Any]:
        return self.version().notes

    def version(self) -> Version:
        number, content = self._journal.latest()
        return Version(**content) if number else Version(0, [], [], {})

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of `version` (default: current). Later writes do not affect the returned DataFrame."""
        version = version or self.version()
        base = self._scan(version.base, self.schema)
        if not version.upserts:
            return base
        changes = self._changes(version)
        unchanged_rows = lookup_join(
            base, changes.select(self.key), self.key, "left_anti"
        )
        latest_changes = self._newest(changes) if len(version.upserts) > 1 else changes
        return unchanged_rows.union(
            latest_changes.filter(F.col(_DELETED).isNull()).select(self.schema.names)
        )

    def adopt(self, source: Location) -> None:
        """Register existing Parquet files as the table's base data. They are never copied or modified."""
        self._commit(self.version(), {}, base=[source.qualified().path], upserts=[])

    def annotate(self, **notes: Any) -> None:
        """Commit metadata without changing any rows."""
        self._commit(self.version(), notes)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        version = self.version()
        self._commit(
            version,
            notes,
            base=[self._write(rows.select(self.schema.names), version)],
            upserts=[],
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows. If the table has a key, their keys must never have been in the table before."""
        version = self.version()
        new_dir = self._write(rows.select(self.schema.names), version)
        version = self._commit(version, notes, base=[*version.base, new_dir])
        if len(version.base) >= MAX_APPENDED_FOLDERS:
            self._merge_appends(version)

    def upsert(
        self, rows: DataFrame, deleted_keys: DataFrame | None = None, **notes: Any
    ) -> None:
        """Upsert `rows` by key and delete `deleted_keys`. Each key must appear at most once across both inputs."""
        version = self.version()
        if not version.base:
            self.replace(rows, **notes)
            return
        changes = rows.select(self.schema.names)
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*self.key, F.lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = self._commit(
            version, notes, upserts=[*version.upserts, self._write(changes, version)]
        )
        if len(version.upserts) >= MAX_PENDING_UPSERTS:
            self._merge_upserts(version)

    def compact(self) -> None:
        """Rewrite the current snapshot into a single directory."""
        self.replace(self.read())

    def superseded(self) -> list[Location]:
        """List directories unused by the current version or an in-progress write. They are retained for active readers."""
        version = self.version()
        candidate_dirs = (
            directory
            for directory in self.root.glob("data-*")
            if int(directory.name.split("-")[1]) <= version.number
        )
        return [
            directory
            for directory in candidate_dirs
            if directory.name not in version.base + version.upserts
        ]

    def _changes(self, version: Version) -> DataFrame:
        change_schema = StructType([*self.schema, StructField(_DELETED, BooleanType())])
        upserts = (
            self._scan([name], change_schema).withColumn("_turn", F.lit(index))
            for index, name in enumerate(version.upserts)
        )
        return reduce(DataFrame.union, upserts)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_group(changes, self.key, [F.desc("_turn")]).drop("_turn")

    def _merge_upserts(self, version: Version) -> None:
        base_bytes, pending_bytes = (
            sum(self._folder(name).size() for name in names)
            for names in (version.base, version.upserts)
        )
        if pending_bytes >= MAX_PENDING_SHARE * base_bytes:
            self.compact()
        else:
            self._commit(
                version,
                {},
                upserts=[self._write(self._newest(self._changes(version)), version)],
            )

    def _merge_appends(self, version: Version) -> None:
        """Compact appends, skipping old directories larger than all later ones combined to limit write amplification."""
        sizes = [self._folder(name).size() for name in version.base]
        start_index = 0
        while start_index < len(sizes) - 2 and sizes[start_index] > sum(
            sizes[start_index + 1 :]
        ):
            start_index += 1
        recent_rows = self._scan(version.base[start_index:], self.schema).hint(
            "rebalance", *self.divided_by
        )
        self._commit(
            version,
            {},
            base=[*version.base[:start_index], self._write(recent_rows, version)],
        )

    def _commit(
        self, old: Version, notes: dict[str, Any], **directories: list[str]
    ) -> Version:
        new = old._replace(
            number=old.number + 1, notes={**old.notes, **notes}, **directories
        )
        self._journal.add(old.number, new._asdict())
        return new

    def _write(self, rows: DataFrame, after: Version) -> str:
        name = f"data-{after.number + 1}-{uuid.uuid4().hex}"
        rows.write.partitionBy(self.divided_by).parquet(self._folder(name).path)
        return name

    def _folder(self, name: str) -> Location:
        """Resolve a data path. Managed paths are relative so the table can be moved; external paths are absolute."""
        return Location(self.spark, name) if "/" in name else self.root / name

    def _scan(self, names: list[str], schema: StructType) -> DataFrame:
        if not names:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        paths = [self._folder(name).path for name in names]
        if self.divided_by:
            # Spark's partition discovery supports only one root path per read.
            return reduce(
                DataFrame.union,
                (reader.parquet(path).select(schema.names) for path in paths),
            )
        return reader.parquet(*paths)
