"""Change detection and SCD Type 2 history built from daily full snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from cardloom.operators.calendar import diff_consecutive_days, run_dates
from cardloom.operators.ranking import first_per_group
from cardloom.operators.snapshots import (
    dedupe_daily_cards,
    dedupe_daily_cards_low_shuffle,
    dedupe_daily_cards_partitioned,
)
from cardloom.schemas import (
    CARD_DETAILS,
    CARD_FIELDS,
    CARD_KEY,
    FINAL_CARD,
    make_struct,
)
from cardloom.sources.tables import read_table
from cardloom.storage.files import Location
from cardloom.storage.versioned import VersionedTable
from cardloom.storage.workspace import Workspace

VERSION_SCHEMA = StructType(
    [
        *FINAL_CARD,
        *make_struct(
            valid_from=DateType(), valid_to=DateType(), version_no=IntegerType()
        ),
    ]
)


def detect_daily_changes(cards: DataFrame) -> DataFrame:
    """Return the cards added, removed or changed on each day compared with the previous stored snapshot.

    Detail columns are shuffled as hashes. Full text is shuffled only to deduplicate cards repeated within a day.
    """
    old, new = F.col("old"), F.col("new")
    kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = F.concat_ws(
        ",", *(F.when(old[field] != new[field], field) for field in CARD_DETAILS)
    )
    hashes = F.struct(*(F.xxhash64(field).alias(field) for field in CARD_DETAILS))
    changes = diff_consecutive_days(
        dedupe_daily_cards_low_shuffle(cards), run_dates(cards), CARD_KEY, hashes
    ).dropna(subset="prev_date")
    return changes.select(
        "run_date",
        *CARD_KEY,
        "prev_date",
        kind.alias("change_kind"),
        changed_fields.alias("changed_fields"),
    )


def build_card_versions(cards: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build one SCD Type 2 row per card version over `days`. `valid_to` is exclusive, or null for current versions."""
    card_window = Window.partitionBy(*CARD_KEY).orderBy("run_date")
    return (
        diff_consecutive_days(
            dedupe_daily_cards_partitioned(cards, days),
            days,
            CARD_KEY,
            F.struct(*CARD_DETAILS),
        )
        .select(
            "*",
            "new.*",
            F.col("run_date").alias("valid_from"),
            F.lead("run_date").over(card_window).alias("valid_to"),
            F.count("new").over(card_window).cast("int").alias("version_no"),
        )
        .filter(F.col("new").isNotNull())
        .select(VERSION_SCHEMA.names)
    )


class CardHistory(VersionedTable):
    """SCD Type 2 table that stores the output of `build_card_versions` and supports incremental daily merges."""

    def __init__(self, root: Location):
        super().__init__(root, VERSION_SCHEMA, key=[*CARD_KEY, "valid_from"])

    def rebuild(self, cards: DataFrame) -> None:
        days = run_dates(cards)
        self.replace(
            build_card_versions(cards, days),
            last_day=days[-1].isoformat() if days else "",
        )

    def merge_day(self, cards: DataFrame, day: date) -> None:
        """Close outdated versions and insert new ones for `day`, without reading earlier snapshots.

        Merging the latest day again is a no-op. An earlier day raises ValueError and requires a rebuild.
        """
        last_day = self.notes.get("last_day", "")
        if day.isoformat() < last_day:
            raise ValueError(f"the history already reaches {last_day}")
        if day.isoformat() > last_day:
            self.upsert(
                self._changed_versions(cards.filter(F.col("run_date") == day), day),
                last_day=day.isoformat(),
            )

    def _changed_versions(self, cards: DataFrame, day: date) -> DataFrame:
        latest_versions = first_per_group(self.read(), CARD_KEY, [F.desc("valid_from")])
        existing = latest_versions.select(
            *CARD_KEY, F.struct(*VERSION_SCHEMA.names).alias("held")
        )
        incoming = dedupe_daily_cards(cards).select(
            *CARD_KEY, F.struct(*CARD_FIELDS).alias("seen")
        )

        is_current = F.col("held").isNotNull() & F.col("held.valid_to").isNull()
        is_unchanged = F.struct(*(f"held.{field}" for field in CARD_FIELDS)).eqNullSafe(
            F.col("seen")
        )
        closed_version = F.when(
            is_current, F.col("held").withField("valid_to", F.lit(day))
        )
        new_version = (
            F.col("seen")
            .withField("valid_from", F.lit(day))
            .withField("valid_to", F.lit(None).cast("date"))
            .withField("version_no", F.zeroifnull("held.version_no") + 1)
        )
        changes = existing.join(incoming, list(CARD_KEY), "full").filter(
            ~(is_current & is_unchanged)
        )
        return (
            changes.select(
                F.explode(F.array(closed_version, new_version)).alias("version")
            )
            .dropna()
            .select("version.*")
        )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive snapshots in the final layer."""
    return detect_daily_changes(read_table(spark, data_dir, "final_cards"))


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every card version with its validity interval and read the table back."""
    history = CardHistory(Workspace(spark, "history").root)
    history.rebuild(read_table(spark, data_dir, "final_cards"))
    return history.read()


def extend_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same result as `card_history` incrementally, merging the latest day into the earlier history."""
    cards = read_table(spark, data_dir, "final_cards")
    history = CardHistory(Workspace(spark, "history").root)
    for latest_day in run_dates(cards)[-1:]:
        history.rebuild(cards.filter(F.col("run_date") < latest_day))
        history.merge_day(cards, latest_day)
    return history.read()
