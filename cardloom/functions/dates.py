"""Helpers for run dates in job arguments, partition paths and columns."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PART_FORMATS = {"run_year": "yyyy", "run_month": "MM", "run_day": "dd"}


def run_day(year: int | str, month: int | str, day: int | str) -> date:
    """Build the run date from scheduler arguments. Raises ValueError if the date is invalid."""
    return date(int(year), int(month), int(day))


def format_date_path(day: date) -> str:
    """Format a date as a zero-padded `YYYY/MM/DD` path."""
    return day.isoformat().replace("-", "/")


def parse_date_path(path: str) -> date:
    """Parse the date from a path ending in `YYYY/MM/DD`."""
    return run_day(*path.split("/")[-3:])


def date_from_file_path(file_path: Column) -> Column:
    """Extract the partition date of a file located directly under a `YYYY/MM/DD` folder."""
    date_path = F.substring_index(F.substring_index(file_path, "/", -4), "/", 3)
    return F.replace(date_path, F.lit("/"), F.lit("-")).cast("date")


def partition_path(layer: Column, day: Column) -> Column:
    """Build the `LAYER/YYYY/MM/DD` partition path."""
    return F.concat(layer, F.date_format(day, "/yyyy/MM/dd"))


def date_parts(day: Column) -> dict[str, Column]:
    """Return the year, month and day as zero-padded string columns, keyed by column name."""
    return {
        name: F.date_format(day, pattern) for name, pattern in DATE_PART_FORMATS.items()
    }


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket_start(timestamp: Column, interval: timedelta) -> Column:
    """Floor `timestamp` to a multiple of `interval`, aligned to UTC regardless of the session time zone."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_microseconds(interval)))
    )
