"""Strict JSON parsing of page payloads.

A payload is valid if it is exactly one well-formed JSON object whose `cards` is an array. Spark's JSON parser
is too lenient in some ways (single quotes, trailing content) and too strict in another (one non-object
element nulls the whole array). It also reformats floating-point numbers that it reads as strings. These
expressions work around those differences inside the JVM, independently of the session configuration.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from cardloom.schemas import SOURCE_CARD, with_json_field_names, make_struct

# The column where the JSON parser stores records that don't match the declared schema.
CORRUPT_RECORD_COLUMN = "_misfit"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# JSON token patterns. Plain integers are the only numbers whose original formatting the parser preserves.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d*+)(?![.eE])"
_NUMBER = r"-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?"
_NEXT_NON_PLAIN_NUMBER = rf'\G((?:[^-"\d]++|{_STRING}|{_PLAIN_INTEGER})*+)({_NUMBER})'
_JSON_TYPE_BY_FIRST_CHAR = {
    "": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def parse_json_strict(text: Column, kind: DataType) -> Column:
    """Parse `text` into a one-element array, or return null unless it is exactly one JSON value of type `kind`.

    The text is parsed inside a wrapper object that ends with the text's checksum. The parser only reaches the
    checksum if the value is complete and has no trailing content.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    wrapper_schema = make_struct(
        values=ArrayType(kind), seal=LongType(), **{CORRUPT_RECORD_COLUMN: StringType()}
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed[CORRUPT_RECORD_COLUMN].isNull()
            & (parsed["seal"] == checksum)
            & (F.array_size(parsed["values"]) == 1)
        )
        return F.when(is_valid, parsed["values"])

    return _let(F.from_json(wrapped, wrapper_schema, STRICT_JSON_OPTIONS), unwrap)


def parse_cards_array(payload: Column, kind: DataType) -> Column:
    """Parse the `cards` array, or return null if the payload is invalid or any element doesn't match `kind`."""
    return parse_json_strict(payload, make_struct(cards=ArrayType(kind)))[0]["cards"]


def card_count(payload: Column) -> Column:
    """Return the length of the `cards` array, or null if the payload is invalid."""
    return F.array_size(parse_cards_array(payload, StringType()))


def blank_json_strings(text: Column) -> Column:
    """Empty every string value in well-formed JSON, so a value's type can be inferred after reading it as text."""
    return F.regexp_replace(text, rf'({_STRING}\s*+:)|(?=(")){_STRING}', "$1$2$2")


def json_type(value: Column) -> Column:
    """Infer the JSON type of a value read as text from the output of `blank_json_strings`.

    Returns 'array', 'boolean', 'number', 'object' or 'string', or null for a JSON null.
    """
    cases = (
        F.when(F.substring(value, 1, 1) == first_char, kind)
        for first_char, kind in _JSON_TYPE_BY_FIRST_CHAR.items()
    )
    return F.coalesce(*cases, F.when(value.isNotNull(), "number"))


def parse_typed_cards(payload: Column, schema: StructType) -> Column:
    """Parse a payload's cards into `schema` structs, or return null if the payload is invalid.

    Clean payloads are parsed only once. A type mismatch nulls only the affected field or element, and numbers in
    string fields keep their original formatting.
    """

    def preserve_number_format(cards: Column) -> Column:
        reparsed = _with_numbers_as_sent(cards, payload, schema)
        return F.when(
            _needs_number_reparse(cards, payload, schema), reparsed
        ).otherwise(cards)

    clean_cards = parse_cards_array(payload, with_json_field_names(schema)).cast(
        ArrayType(schema)
    )
    return _let(
        F.coalesce(clean_cards, _parse_cards_individually(payload, schema)),
        preserve_number_format,
    )


def error_message(payload: Column) -> Column:
    """Extract the `error` string from a well-formed JSON object, or null if there is none."""

    def parse_error_field(text: Column) -> Column:
        return parse_json_strict(text, make_struct(error=StringType()))[0]["error"]

    return _let(
        parse_error_field(payload),
        lambda message: F.when(
            message.isNotNull()
            & (parse_error_field(blank_json_strings(payload)) == ""),
            message,
        ),
    )


def _parse_cards_individually(payload: Column, schema: StructType) -> Column:
    def parse_card(text: Column, blanked_card: Column) -> Column:
        # String elements are already unquoted at this point and could be mistaken for objects.
        return F.when(
            blanked_card != "",
            F.from_json(text, with_json_field_names(schema), STRICT_JSON_OPTIONS),
        )

    blanked_cards = F.from_json(
        blank_json_strings(payload), make_struct(cards=ArrayType(StringType()))
    )["cards"]
    return F.zip_with(
        parse_cards_array(payload, StringType()), blanked_cards, parse_card
    ).cast(ArrayType(schema))


def _needs_number_reparse(cards: Column, payload: Column, schema: StructType) -> Column:
    """Check whether the string fields of `cards` must be reparsed from `payload` to preserve number formatting.

    Text inside a string can look like the start of a decimal, as the seconds of every stored page's `fetched_at` do.
    A match must therefore also end like a JSON number, unless a string field contains an object whose numbers could
    be mistaken for numeric fields.
    """
    numeric_names = "|".join(
        field.name for field in SOURCE_CARD if isinstance(field.dataType, NumericType)
    )
    numeric_key = f'"(?:{numeric_names})":'
    number_start = rf"[:\[,]\s*+(?=-0|-?\d++[.eE])(?<!{numeric_key} ?)"
    string_fields = [
        field.name
        for field in schema
        if field.dataType in (StringType(), ArrayType(StringType()))
    ]
    has_numeric_key = F.exists(
        cards,
        lambda card: F.concat_ws(" ", *(card[name] for name in string_fields)).rlike(
            numeric_key
        ),
    )
    return payload.rlike(rf"{number_start}{_NUMBER}\s*+[,\]}}]") | (
        has_numeric_key & payload.rlike(number_start)
    )


def _with_numbers_as_sent(cards: Column, payload: Column, schema: StructType) -> Column:
    """Restore the original number formatting in the string fields of `cards`.

    Reparses the payload with the affected numbers quoted and wrapped in markers, then strips the markers.
    """

    def reparse_with_markers(marker: Column) -> Column:
        start_marker = F.concat(marker, F.lit("<"))
        end_marker = F.concat(F.lit(">"), marker)
        quoted_markers = F.concat(F.lit('"'), start_marker), F.concat(
            end_marker, F.lit('"')
        )

        def strip_markers(text: Column) -> Column:
            return reduce(F.replace, (*quoted_markers, start_marker, end_marker), text)

        def merge_string_fields(card: Column, marked_card: Column) -> Column:
            for field in schema:
                if field.dataType == StringType():
                    card = card.withField(
                        field.name, strip_markers(marked_card[field.name])
                    )
                elif field.dataType == ArrayType(StringType()):
                    card = card.withField(
                        field.name, F.transform(marked_card[field.name], strip_markers)
                    )
            return card

        replacement = F.concat(
            F.lit("$1"), quoted_markers[0], F.lit("$2"), quoted_markers[1]
        )
        marked_payload = F.regexp_replace(
            payload, F.lit(_NEXT_NON_PLAIN_NUMBER), replacement
        )
        return F.zip_with(
            cards,
            _let(
                marked_payload, lambda marked: _parse_cards_individually(marked, schema)
            ),
            merge_string_fields,
        )

    # A payload won't contain its own hash, so the hash is safe to use as a marker.
    return _let(F.xxhash64(payload).cast("string"), reparse_with_markers)
