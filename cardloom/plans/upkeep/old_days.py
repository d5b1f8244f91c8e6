"""A deduplicated archive of expired final-layer partitions, so that the originals can be deleted."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StructType

from cardloom.functions.text import fingerprint
from cardloom.operators.calendar import run_dates
from cardloom.operators.joins import repeated
from cardloom.plans.loading import load_tables
from cardloom.plans.upkeep.retention import RETENTION_DAYS
from cardloom.schemas import CARD_FIELDS, FINAL_CARD, make_struct
from cardloom.storage.lake import Lake
from cardloom.storage.layers import AbsentDay
from cardloom.storage.versioned import VersionedTable
from cardloom.storage.workspace import (
    Workspace,
    materialize_with_metrics,
    scratch_scope,
)

_CONTENT_SCHEMA = StructType(
    [
        *FINAL_CARD,
        *make_struct(run_dates=ArrayType(DateType()), copies=ArrayType(LongType())),
    ]
)


class OldDays(VersionedTable):
    """A table with one row per distinct card, its ascending `run_dates`, and its row count per date in `copies`."""

    def __init__(self, lake: Lake):
        super().__init__(lake.root / "old_days", _CONTENT_SCHEMA)
        self.final = lake.final

    def days(self) -> list[date]:
        """Return the archived days, including those with no cards."""
        return list(map(date.fromisoformat, self.notes.get("days", [])))

    def add_expired(self, keep_days: int = RETENTION_DAYS) -> list[date]:
        """Archive final-layer partitions at least `keep_days` older than the latest, and return their dates.

        The written archive is validated against the source partitions, which are safe to delete once this returns.
        An already archived day is rewritten only if its source partition has changed.
        """
        stored_days = self.final.days()
        expired_days = [
            day for day in stored_days[:-1] if (stored_days[-1] - day).days >= keep_days
        ]
        archived_days = set(self.days())
        if pending_days := sorted(set(expired_days) - archived_days) + self._differing(
            sorted(archived_days.intersection(expired_days))
        ):
            self._fold_in(pending_days)
            if mismatched_days := self._differing(pending_days):
                raise RuntimeError(
                    f"the archive doesn't give back {', '.join(map(str, mismatched_days))}"
                )
        return expired_days

    def restore(self, day: date) -> None:
        """Restore an archived day to the final layer. Raises AbsentDay if it is not archived."""
        if day not in self.days():
            raise AbsentDay(f"{day} is not in {self.root.path}")
        with scratch_scope():
            day_entries = self._entries().filter(F.col("run_date") == day)
            entries, metrics = materialize_with_metrics(
                day_entries, total=F.zeroifnull(F.sum("copies"))
            )
            self.final.write(
                repeated(entries, F.col("copies"), metrics["total"]).drop("copies"),
                [day],
            )

    def _entries(self) -> DataFrame:
        daily_counts = F.inline(F.arrays_zip("run_dates", "copies")).alias(
            "run_date", "copies"
        )
        return self.read().select(*CARD_FIELDS, daily_counts)

    def _fold_in(self, days: Sequence[date]) -> None:
        new_entries = (
            self.final.cards(days)
            .groupBy(*CARD_FIELDS, "run_date")
            .agg(F.count("*").alias("copies"))
        )
        entries = (
            self._entries()
            .filter(~F.col("run_date").isin(list(days)))
            .unionByName(new_entries)
        )
        # Each distinct card has at most one entry per day, regardless of how many duplicates it has.
        sorted_entries = F.sort_array(F.collect_list(F.struct("run_date", "copies")))
        distinct_cards = entries.groupBy(*CARD_FIELDS).agg(
            sorted_entries["run_date"].alias("run_dates"),
            sorted_entries["copies"].alias("copies"),
        )
        self.replace(
            distinct_cards,
            days=sorted(day.isoformat() for day in {*self.days(), *days}),
        )

    def _differing(self, days: Sequence[date]) -> list[date]:
        if not days:
            return []
        content_hash = fingerprint(*CARD_FIELDS).alias("content")
        archived_counts = (
            self._entries()
            .filter(F.col("run_date").isin(list(days)))
            .select("run_date", content_hash, "copies")
        )
        signed_counts = archived_counts.union(
            self.final.cards(days).select("run_date", content_hash, F.lit(-1))
        )
        return run_dates(
            signed_counts.groupBy("run_date", "content")
            .agg(F.sum("copies").alias("left"))
            .filter("left != 0")
        )


def archive_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the final cards into a lake, then archive and delete partitions outside the one-week retention period."""
    workspace = Workspace(spark, "lake")
    archive = OldDays(
        load_tables(Lake(spark, workspace.root.path), data_dir, "final_cards")
    )
    for day in archive.add_expired():
        workspace.remove(archive.final.folder(day))
    return archive.read()
