"""Column expressions for parsing pagination metadata from response headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.functions.text import first_capture


def link_entry_regex(relation: str) -> str:
    """Build a regex for a `<target>; rel="relation"` entry of a Link header. Group 1 captures the target."""
    return rf'(?:^|,)\s*<([^<>]*)>;\s*rel=(?:"{relation}"|{relation})\s*(?=,|$)'


def extract_link_target(link_header: Column | str, relation: str) -> Column:
    """Extract the target of the first Link header entry for `relation`, or null if there is none."""
    return first_capture(link_header, link_entry_regex(relation))


def header_number(header: Column | str) -> Column:
    """Parse a count header of 1 to 12 digits with optional surrounding spaces. Returns null for anything else."""
    return F.regexp_extract(header, r"\A *([0-9]{1,12}) *\z", 1).try_cast("bigint")


def page_count(page_size: Column, total: Column) -> Column:
    """Return the number of pages needed for `total` cards, or null unless both inputs are positive."""
    return F.when(
        (page_size > 0) & (total > 0),
        F.call_function("div", total + page_size - 1, page_size),
    )


def progress_aggregates() -> list[Column]:
    """Return the `cards_fetched`, `declared_total` and `percent_done` aggregates.

    Expects one response per page. The declared total is summed over first pages only.
    """
    cards_fetched = F.zeroifnull(F.sum(header_number("count_header")))
    declared_total = F.sum(F.when(F.col("page_no") == 1, header_number("total_header")))
    percent_done = percent(cards_fetched, declared_total)
    return [
        cards_fetched.alias("cards_fetched"),
        declared_total.alias("declared_total"),
        percent_done.alias("percent_done"),
    ]


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half up to one decimal, or null unless `total` is positive.

    Uses integer arithmetic because floating-point division can round ties the wrong way.
    """
    numerator = part.cast("decimal(20,0)") * 2000 + total
    tenths = (numerator - numerator % (total * 2)) / (total * 2)
    return F.when(total > 0, (tenths / 10).cast("double"))
