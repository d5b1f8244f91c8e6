"""Field lists and explicit schemas. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fields of a final card, the searchable subset, and the column order in search results.
CARD_FIELDS = (
    "name",
    "subtypes",
    "text",
    "flavor",
    "artist",
    "multiverseid",
    "imageurl",
)
SEARCHED_FIELDS = ("name", "text", "artist")
DISPLAY_FIELDS = (
    "imageurl",
    "name",
    "subtypes",
    "text",
    "flavor",
    "artist",
    "multiverseid",
)

# The delimiter between a final card's subtypes, and the maximum number of results per search.
LIST_SEPARATOR = ", "
HITS_PER_SEARCH = 20

# Column names are lowercase; these two use camelCase in JSON.
JSON_NAMES = {"imageurl": "imageUrl", "coloridentity": "colorIdentity"}

# A composite key is needed because reprints share a name and the two faces of a card share an ID.
CARD_KEY = ("multiverseid", "name")
CARD_DETAILS = ("subtypes", "text", "flavor", "artist", "imageurl")
CARD_ORDER = ("name", "multiverseid", *CARD_DETAILS)

# A crawl is one feed on one day.
CRAWL_KEY = ("run_date", "feed_id")
PAGE_KEY = (*CRAWL_KEY, "page_no")

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_CARD_STRING_FIELDS = dict.fromkeys(CARD_FIELDS, _STRING)


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType with the given fields, all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_json_field_names(data_type: DataType) -> DataType:
    """Return `data_type` with fields recursively renamed to their JSON names. A cast converts between the two."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_json_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return make_struct(
            **{
                JSON_NAMES.get(f.name, f.name): with_json_field_names(f.dataType)
                for f in data_type
            }
        )
    return data_type


# Card schemas: the source record, the projection used for formatting, and the formatted output.
SOURCE_CARD = make_struct(
    artist=_STRING,
    cmc=DoubleType(),
    coloridentity=_STRING_ARRAY,
    colors=_STRING_ARRAY,
    flavor=_STRING,
    imageurl=_STRING,
    multiverseid=_STRING,
    name=_STRING,
    subtypes=_STRING_ARRAY,
    text=_STRING,
)
PROJECTED_CARD = StructType([SOURCE_CARD[name] for name in CARD_FIELDS])
FINAL_CARD = make_struct(**_CARD_STRING_FIELDS)

API_RESPONSES = make_struct(
    response_id=LongType(),
    run_date=DateType(),
    feed_id=LongType(),
    page_no=IntegerType(),
    url=_STRING,
    fetched_at=TimestampType(),
    status=IntegerType(),
    link=_STRING,
    count_header=_STRING,
    total_header=_STRING,
    payload=_STRING,
)
RAW_PAGES = make_struct(
    raw_id=LongType(),
    run_date=DateType(),
    feed_id=LongType(),
    page_no=IntegerType(),
    cards=ArrayType(SOURCE_CARD),
    error_text=_STRING,
)
FINAL_CARDS = make_struct(run_date=DateType(), **_CARD_STRING_FIELDS)
SERVED_CARDS = make_struct(doc_id=LongType(), **_CARD_STRING_FIELDS)
SEARCH_REQUESTS = make_struct(
    request_id=LongType(),
    visitor_id=LongType(),
    requested_at=TimestampType(),
    logged_at=TimestampType(),
    search_text=_STRING,
    latency_ms=IntegerType(),
)
SEARCH_TERMS = make_struct(term_id=LongType(), search_text=_STRING)
