"""The format job: flatten pages from the raw layer into card rows in the final layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardloom.functions.dates import run_day
from cardloom.operators.reshape import fill_null_strings, explode_records, flatten_cards
from cardloom.plans.loading import create_scratch_lake
from cardloom.schemas import SOURCE_CARD
from cardloom.sources.tables import read_table
from cardloom.storage.lake import Lake


def format_day(lake: Lake, year: int | str, month: int | str, day: int | str) -> None:
    """Run `format_days` for a single date supplied by a scheduler."""
    format_days(lake, [run_day(year, month, day)])


def format_days(lake: Lake, days: Sequence[date]) -> None:
    """Replace the days' final cards by those of their raw pages; raises AbsentDay if one was never downloaded."""
    lake.final.write(flatten_cards(lake.raw.pages(days)), days)


def format_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every day in the raw layer and read the final layer back."""
    lake = create_scratch_lake(spark, data_dir, "raw_pages")
    format_days(lake, lake.raw.days())
    return lake.final.cards()


def unnest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw card with all its fields. Null strings become empty; numbers and arrays are unchanged."""
    cards = explode_records(read_table(spark, data_dir, "raw_pages"))
    return fill_null_strings(
        cards.select("raw_id", "card_no", "run_date", *SOURCE_CARD.names)
    )
