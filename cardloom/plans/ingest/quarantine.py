"""Validate response payloads and quarantine invalid ones with a reason instead of silently dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cardloom.functions.payloads import (
    card_count,
    parse_cards_array,
    error_message,
    parse_json_strict,
)
from cardloom.schemas import SOURCE_CARD
from cardloom.sources.tables import read_table
from cardloom.storage.files import Location
from cardloom.storage.workspace import Workspace


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add `verdict`, `accepted`, `n_cards` and the `error_text` reported in the payload.

    Rejected payloads get the verdict 'no_body', 'not_json' or 'no_cards'. An accepted payload is 'damaged' if a card
    is not an object or its subtypes are not an array, which causes data loss during formatting, and otherwise 'good'.
    """
    payload = F.col("payload")
    n_well_formed = F.col("n_sound")
    n_cards = F.col("n_cards")
    verdict = (
        F.when(n_well_formed.isNotNull(), "good")
        .when(n_cards.isNotNull(), "damaged")
        .when(payload.isNull() | (payload == ""), "no_body")
        .when(parse_json_strict(payload, StringType()).isNull(), "not_json")
        .otherwise("no_cards")
    )
    return (
        responses.withColumn(
            "n_sound",
            F.array_size(
                parse_cards_array(payload, StructType([SOURCE_CARD["subtypes"]]))
            ),
        )
        .withColumn("n_cards", F.coalesce(n_well_formed, card_count(payload)))
        .select(
            *responses.columns,
            verdict.alias("verdict"),
            n_cards.isNotNull().alias("accepted"),
            n_cards,
            error_message(payload).alias("error_text"),
        )
    )


def store_validated_responses(responses: DataFrame, output_dir: Location) -> DataFrame:
    """Validate the responses, write them to a new directory partitioned by `accepted`, and read them back.

    Both partitions come from a single write, so every response ends up in exactly one of them.
    """
    validated = validate_responses(responses)
    validated.write.partitionBy("accepted").parquet(output_dir.path)
    return output_dir.spark.read.schema(validated.schema).parquet(output_dir.path)


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined responses to separate partitions and return each validation result."""
    output_dir = Workspace(spark, "quarantine").root / "responses"
    validated = store_validated_responses(
        read_table(spark, data_dir, "api_responses"), output_dir
    )
    return validated.select(
        "response_id", "verdict", "accepted", "n_cards", "error_text"
    )
