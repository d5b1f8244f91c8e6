"""Flatten pages of nested cards into records. All transformations here are narrow (no shuffle)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.schemas import CARD_FIELDS, DISPLAY_FIELDS, LIST_SEPARATOR


def explode_records(
    pages: DataFrame, array_column: str = "cards", position_column: str = "card_no"
) -> DataFrame:
    """Explode `array_column` into one row per element, with its 1-based position and its fields as columns.

    Null and empty arrays produce no rows; a null element produces a row of nulls.
    """
    other_columns = [name for name in pages.columns if name != array_column]
    # A plain explode makes the optimizer infer a filter on the array, which would parse a computed array three times.
    exploded = pages.select(
        *other_columns, F.posexplode_outer(array_column).alias("_index", "_record")
    )
    return exploded.filter(F.col("_index").isNotNull()).select(
        *other_columns, (F.col("_index") + 1).alias(position_column), "_record.*"
    )


def select_nested_fields(array_column: str, fields: Sequence[str]) -> Column:
    """Project an array of structs to `fields`. Doing this before exploding lets the scan prune the other fields."""
    return F.arrays_zip(
        *(F.col(array_column)[field].alias(field) for field in fields)
    ).alias(array_column)


def fill_null_strings(
    records: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Replace nulls with '' in top-level string columns. Columns of other types are unchanged."""
    return records.na.fill("", subset and list(subset))


def join_array_column(
    records: DataFrame, column: str, separator: str = LIST_SEPARATOR
) -> DataFrame:
    """Replace an array column with its non-null elements joined in order, or '' if there are none."""
    return records.withColumn(column, F.concat_ws(separator, column))


def flatten_cards(pages: DataFrame, carry: Sequence[str] = ("run_date",)) -> DataFrame:
    """Return one flat row per element of `cards`: the `carry` columns, then the card fields with nulls filled."""
    cards = explode_records(pages).select(*carry, *CARD_FIELDS)
    return fill_null_strings(join_array_column(cards, "subtypes"), CARD_FIELDS)


def select_display_columns(hits: DataFrame) -> DataFrame:
    """Select the search hit columns in display order, omitting the document id."""
    return hits.select("hit_no", *DISPLAY_FIELDS)
