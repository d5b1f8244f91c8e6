"""The document collection that serves search queries."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cardloom.schemas import SERVED_CARDS
from cardloom.storage.files import Location
from cardloom.storage.versioned import VersionedTable

# `last_seen` is the run date that last wrote a document; it is null for documents registered through `adopt`.
DOCUMENT_SCHEMA = StructType([*SERVED_CARDS, StructField("last_seen", DateType())])


class Collection(VersionedTable):
    """Stores one document per card. Ascending `doc_id` defines the order; IDs are unique but not consecutive."""

    def __init__(self, root: Location):
        super().__init__(root, DOCUMENT_SCHEMA, key=["doc_id"])

    def publish(self, cards: DataFrame, day: date, **notes: Any) -> None:
        """Overwrite the collection with one day's cards, assigning new document IDs in input order."""
        documents = assign_doc_ids(
            cards.withColumn("last_seen", F.lit(day)), after_id=0
        )
        self.replace(documents, highest_id=0, day=day.isoformat(), **notes)

    def published_day(self) -> date | None:
        """Return the run date of the last export of any kind, or None if there has been none."""
        day = self.notes.get("day")
        return date.fromisoformat(day) if day else None

    def highest_id(self) -> int:
        """Return the `doc_id` high-water mark since the last `publish`, including deleted documents."""
        current_max_id = self.read().agg(F.max("doc_id")).first()[0]
        return max(current_max_id or 0, self.notes.get("highest_id", 0))


def assign_doc_ids(cards: DataFrame, after_id: int) -> DataFrame:
    """Assign each card a unique ID above `after_id`. Each partition has its own ID range, avoiding a shuffle."""
    return cards.withColumn("doc_id", F.monotonically_increasing_id() + (after_id + 1))
