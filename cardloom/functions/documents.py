"""JSON serialization of final-layer cards, as single documents or in a `{"cards": [...]}` envelope."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardloom.functions.payloads import STRICT_JSON_OPTIONS
from cardloom.schemas import CARD_FIELDS, FINAL_CARD, with_json_field_names, make_struct

CARD_LIST = ArrayType(FINAL_CARD)
_ENVELOPE_SCHEMA = with_json_field_names(make_struct(cards=CARD_LIST))


def card_struct() -> Column:
    """Combine the seven card columns into a struct."""
    return F.struct(*CARD_FIELDS)


def collect_sorted_cards(order_col: str) -> Column:
    """Aggregate a group's cards into an array sorted by `order_col`. Use only for groups of bounded size."""
    return F.sort_array(
        F.collect_list(F.struct(order_col, card_struct().alias("card")))
    )["card"]


def to_document(card: Column) -> Column:
    """Serialize a card struct to a single line of JSON."""
    return F.to_json(card.cast(with_json_field_names(FINAL_CARD)))


def from_document(document: Column) -> Column:
    """Parse a JSON document into a card struct. Inverse of `to_document`."""
    return F.from_json(
        document, with_json_field_names(FINAL_CARD), STRICT_JSON_OPTIONS
    ).cast(FINAL_CARD)


def to_envelope(cards: Column) -> Column:
    """Serialize an array of card structs to a JSON search response."""
    return F.to_json(F.struct(cards).cast(_ENVELOPE_SCHEMA))


def from_envelope(body: Column) -> Column:
    """Parse a JSON search response into an array of card structs. Inverse of `to_envelope`."""
    return F.from_json(body, _ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)["cards"].cast(
        CARD_LIST
    )
