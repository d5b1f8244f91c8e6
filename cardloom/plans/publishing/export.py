"""Export a daily snapshot from the final layer to the served collection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.dates import run_day
from cardloom.functions.documents import card_struct, from_document, to_document
from cardloom.operators.ordered import salted_sort
from cardloom.plans.loading import create_scratch_lake
from cardloom.plans.search.saved import search_many
from cardloom.schemas import CARD_FIELDS, CARD_ORDER
from cardloom.sources.tables import read_table
from cardloom.storage.collection import assign_doc_ids
from cardloom.storage.document_store import DocumentStore
from cardloom.storage.lake import Lake
from cardloom.storage.workspace import Workspace, materialize, scratch_scope


class EmptyDayError(ValueError):
    """Raised when a day has no cards, since exporting it would empty the served collection."""


def read_cards_to_export(lake: Lake, day: date) -> DataFrame:
    """Read the day's cards from the final layer. Raise if the partition is missing or empty (`EmptyDayError`)."""
    cards = lake.final.cards([day])
    # `isEmpty` would open every split in the partition; `take` stops at the first non-empty one.
    if not cards.select().take(1):
        raise EmptyDayError(f"{day} has no cards")
    return cards


def export_day(
    lake: Lake,
    year: int | str,
    month: int | str,
    day: int | str,
    order: Sequence[str] = (),
) -> None:
    """Atomically replace the collection with the day's cards. A missing or empty day raises and leaves it unchanged.

    Search results follow storage order, which is the file order unless `order` specifies sort columns.
    """
    run_date = run_day(year, month, day)
    cards = read_cards_to_export(lake, run_date)
    lake.collection.publish(salted_sort(cards, order) if order else cards, run_date)


def export_to_store(lake: Lake, day: date, store: DocumentStore) -> None:
    """Overwrite an external store with the day's cards, assigning ids in name order.

    Documents are materialized before writing, so a missing, empty or corrupt partition leaves the store unchanged.
    """
    with scratch_scope():
        store.replace(
            materialize(
                assign_doc_ids(
                    salted_sort(read_cards_to_export(lake, day), CARD_ORDER), after_id=0
                )
            )
        )


def push_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest final snapshot to a store seeded with the served cards, then run the saved searches on it."""
    store = DocumentStore(
        spark, "parquet", {"path": (Workspace(spark, "store").root / "cards").path}
    )
    store.replace(read_table(spark, data_dir, "served_cards"))
    lake = create_scratch_lake(spark, data_dir, "final_cards")
    for latest_date in lake.final.days()[-1:]:
        export_to_store(lake, latest_date, store)
    return search_many(read_table(spark, data_dir, "search_terms"), store.read())


def export_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the served collection with the latest final snapshot and return its contents."""
    lake = create_scratch_lake(spark, data_dir, "final_cards", "served_cards")
    for latest_date in lake.final.days()[-1:]:
        export_day(lake, latest_date.year, latest_date.month, latest_date.day)
    return lake.collection.read().select(*CARD_FIELDS)


def card_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each final card to JSON for bulk loading, and include the fields parsed back from the document."""
    cards = read_table(spark, data_dir, "final_cards")
    documents = cards.select("run_date", to_document(card_struct()).alias("document"))
    return documents.withColumn("card", from_document(F.col("document"))).select(
        "run_date", "document", "card.*"
    )
