"""Read and write an external document store through its Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardloom.schemas import JSON_NAMES, SERVED_CARDS, with_json_field_names


@dataclass(frozen=True)
class DocumentStore:
    """A store accessed with the Spark format `connector` and its `options`. A file format with a `path` also works."""

    spark: SparkSession
    connector: str
    options: Mapping[str, str]

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the store from the executors. Whether readers can see a partial write depends on the connector."""
        renamed_df = documents.select(SERVED_CARDS.names).withColumnsRenamed(JSON_NAMES)
        renamed_df.write.format(self.connector).options(**self.options).mode(
            "overwrite"
        ).save()

    def read(self) -> DataFrame:
        """Read `doc_id` and the card fields from the store."""
        reader = (
            self.spark.read.format(self.connector)
            .options(**self.options)
            .schema(with_json_field_names(SERVED_CARDS))
        )
        return reader.load().toDF(*SERVED_CARDS.names)
