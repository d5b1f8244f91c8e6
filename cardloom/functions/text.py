"""String expressions shared by the jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.schemas import LIST_SEPARATOR


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return F.nullif(text, F.lit(""))


def first_capture(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match. Unlike `regexp_extract`, returns null instead of '' if nothing matches."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def words(text: Column | str) -> Column:
    """Tokenize text into words (maximal runs of letters), in order."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def char_ngrams(text: Column, size: int) -> Column:
    """Return all n-grams of `size` code points, including duplicates. Null or shorter text gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"(?s)(?=(.{{{size}}}))."), 1
    )


def list_entries(joined: Column | str) -> Column:
    """Split a delimited string, such as a final card's subtypes, into its distinct non-empty entries."""
    return F.array_distinct(F.array_remove(F.split(joined, LIST_SEPARATOR), ""))


def fingerprint(*columns: str) -> Column:
    """Compute a SHA-256 digest of string columns, to shuffle instead of the values when only equality matters.

    Lengths are included in the hash to distinguish null from '' and keep column boundaries unambiguous.
    """
    lengths = (
        F.coalesce(F.octet_length(text).cast("string"), F.lit("null"))
        for text in columns
    )
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *columns), 256))
