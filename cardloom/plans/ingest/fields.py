"""Schema inference and drift detection for source cards, showing when the jobs' declared schema needs updating."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardloom.functions.payloads import (
    card_count,
    parse_cards_array,
    blank_json_strings,
    json_type,
)
from cardloom.operators.calendar import diff_consecutive_days, run_dates
from cardloom.sources.tables import read_table


def count_card_fields(responses: DataFrame) -> DataFrame:
    """Return `run_date`, `field_name`, `json_type` and a card `count` for the card fields in valid payloads.

    If an object has duplicate keys, only the last occurrence is counted.
    """
    payload = F.col("payload")
    field_names = F.map_keys("card")
    shapes = F.when(
        card_count(payload) > 0,
        parse_cards_array(blank_json_strings(payload), StringType()),
    )
    cards = responses.select("run_date", F.explode_outer(shapes).alias("card"))
    # With string values blanked, most cards have identical JSON, so group first and parse each shape only once.
    shape_counts = cards.groupBy("run_date", "card").count()
    parsed = shape_counts.select(
        "run_date", "count", F.from_json("card", "map<string, string>").alias("card")
    )
    entries = parsed.select(
        "*", F.posexplode("card").alias("at", "field_name", "value")
    )
    deduped = entries.filter(
        F.array_position(F.reverse(field_names), F.col("field_name"))
        == F.size(field_names) - F.col("at")
    )
    return deduped.select(
        "run_date", "field_name", json_type(F.col("value")).alias("json_type"), "count"
    )


def infer_field_types(responses: DataFrame) -> DataFrame:
    """Return each field's occurrence counts, observed JSON types and inferred type ('string' if the types conflict)."""
    unique_type = F.when(F.min("json_type") == F.max("json_type"), F.min("json_type"))
    return (
        count_card_fields(responses)
        .groupBy("field_name", "json_type")
        .agg(F.sum("count").alias("count"))
        .groupBy("field_name")
        .agg(
            F.sum("count").alias("n_present"),
            F.sum(
                F.when(F.col("json_type").isNull(), F.col("count")).otherwise(0)
            ).alias("n_null"),
            _collect_json_types().alias("json_types"),
            F.coalesce(unique_type, F.lit("string")).alias("inferred_type"),
        )
    )


def detect_field_drift(responses: DataFrame) -> DataFrame:
    """Return the fields that were added, removed or changed type between consecutive run dates."""
    daily_types = (
        count_card_fields(responses)
        .groupBy("run_date", "field_name")
        .agg(_collect_json_types().alias("types"))
    )
    changes = diff_consecutive_days(
        daily_types.filter(F.col("types") != ""),
        run_dates(responses),
        ["field_name"],
        F.col("types"),
    )
    drift_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("retyped")
    )
    report = changes.dropna(subset="prev_date").select(
        "run_date", "field_name", drift_kind.alias("drift"), "old", "new"
    )
    return report.withColumnsRenamed({"old": "old_types", "new": "new_types"})


def infer_card_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the card fields and their types from all recorded responses."""
    return infer_field_types(read_table(spark, data_dir, "api_responses"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card fields that were added, removed or changed type between run dates."""
    return detect_field_drift(read_table(spark, data_dir, "api_responses"))


def _collect_json_types() -> Column:
    """Aggregate the distinct JSON types (at most five) into a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.collect_set("json_type")), ",")
