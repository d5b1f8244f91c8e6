"""The raw and final layers, stored as JSON Lines in daily partitions at `LAYER/YYYY/MM/DD`."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from cardloom.functions.dates import (
    date_from_file_path,
    parse_date_path,
    format_date_path,
)
from cardloom.functions.payloads import STRICT_JSON_OPTIONS, parse_typed_cards
from cardloom.schemas import (
    API_RESPONSES,
    FINAL_CARD,
    JSON_NAMES,
    PROJECTED_CARD,
    with_json_field_names,
    make_struct,
)
from cardloom.sources.tables import BYTES_PER_BATCH
from cardloom.storage.files import Location
from cardloom.storage.workspace import Workspace

_SUCCESS_MARKER = "_SUCCESS"
_REPLACED_NAME = "_replaced"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_DAY_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"

# Request metadata stored under the `_fetch` key in each downloaded page's line.
_FLAGS_SCHEMA = make_struct(rejected=BooleanType(), reused=BooleanType())
_FETCH_SCHEMA = StructType(
    [*(field for field in API_RESPONSES if field.name != "run_date"), *_FLAGS_SCHEMA]
)
_LINE_SCHEMA = make_struct(value=StringType())


class AbsentDay(FileNotFoundError):
    """Raised when a day's partition is missing or incomplete."""


class DatePartitionedLayer:
    """Daily partitions that count as stored only once they have a success marker, which prevents partial reads.

    Each partition is staged and then renamed into place, so a failed overwrite leaves the old data readable.
    The previous copy is kept under `_replaced`.
    """

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark

    def folder(self, day: date) -> Location:
        return self.root / format_date_path(day)

    def has(self, day: date) -> bool:
        return (self.folder(day) / _SUCCESS_MARKER).exists()

    def days(self) -> list[date]:
        """Return the dates of all complete partitions, oldest first."""
        return [
            parse_date_path(marker.parent.path)
            for marker in self.root.glob(f"{_DAY_GLOB}/{_SUCCESS_MARKER}")
        ]

    def read(
        self, schema: StructType, days: Sequence[date] | None = None, **options: str
    ) -> DataFrame:
        """Read `run_date` and the `schema` fields for `days` (default: all). Raises AbsentDay if one is missing."""
        reader = self.spark.read.schema(with_json_field_names(schema)).options(
            **STRICT_JSON_OPTIONS, **options
        )
        return _parse_dated_lines(reader.json(self._paths(days)), schema)

    def lines(self, days: Sequence[date] | None = None) -> DataFrame:
        """Like `read`, but return each line unparsed in the `value` column."""
        return _parse_dated_lines(self.spark.read.text(self._paths(days)), _LINE_SCHEMA)

    def arriving_lines(self) -> DataFrame:
        """Stream unparsed lines, as in `lines`, from files arriving in any partition."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        return _parse_dated_lines(
            reader.text((self.root / _DAY_GLOB).path), _LINE_SCHEMA
        )

    def row_counts(self, count_col: str) -> DataFrame:
        """Return `run_date` and the row count, named `count_col`, for each non-empty partition."""
        return self.lines().groupBy("run_date").agg(F.count("*").alias(count_col))

    def superseded(self) -> list[Location]:
        """List the backups of overwritten partitions."""
        return self.root.glob(f"{_REPLACED_NAME}/*")

    def write(self, rows: DataFrame, days: Sequence[date] = ()) -> None:
        """Overwrite the partitions present in `rows` in a single pass, leaving the others unchanged.

        If `days` is given, all rows must belong to those days, and days with no rows are overwritten too.
        """
        self._replace(_with_json_column_names(rows), days, "json")

    def append(self, rows: DataFrame, staging: Location) -> None:
        """Append rows to their date partitions.

        Files are fully written under `staging` and then moved into place. Retrying with the same `staging`
        is idempotent: it completes an interrupted call without adding duplicates.
        """
        for day, staged_dir in _stage_days(
            _with_json_column_names(rows), staging, "json"
        ):
            if self.folder(day).exists():
                for part_file in staged_dir.glob("part-*"):
                    part_file.move_to(self.folder(day) / part_file.name)
                _write_success_marker(self.folder(day))
            else:
                staged_dir.move_to(self.folder(day))

    def _paths(self, days: Sequence[date] | None) -> list[str]:
        if days is None:
            days = self.days()
        elif missing_paths := [
            self.folder(day).path for day in days if not self.has(day)
        ]:
            raise AbsentDay(f"no finished day in {', '.join(missing_paths)}")
        return [self.folder(day).path for day in days]

    def _replace(self, rows: DataFrame, days: Sequence[date], file_format: str) -> None:
        with closing(Workspace(self.spark, "staging", parent=self.root)) as workspace:
            staged_dirs = {day: workspace.root / day.isoformat() for day in days}
            if len(days) == 1:
                rows.drop("run_date").write.save(staged_dirs[days[0]].path, file_format)
            else:
                staged_dirs.update(_stage_days(rows, workspace.root, file_format))
            for day in sorted(staged_dirs):
                _write_success_marker(staged_dirs[day])
                self._swap_in(day, staged_dirs[day])

    def _swap_in(self, day: date, staged_dir: Location) -> None:
        partition_dir = self.folder(day)
        if not partition_dir.exists():
            staged_dir.move_to(partition_dir)
            return
        backup_dir = self.root / _REPLACED_NAME / f"{day}-{uuid.uuid4().hex}"
        try:
            partition_dir.move_to(backup_dir)
            staged_dir.move_to(partition_dir)
        finally:
            if not partition_dir.exists():
                backup_dir.move_to(partition_dir)


class RawLayer(DatePartitionedLayer):
    """Stores one line per page: the source's original JSON object, including its `cards` array."""

    def pages(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read `run_date` and `cards`, projected to the fields that formatting keeps."""
        return self._parsed(self.lines(days))

    def arriving_pages(self) -> DataFrame:
        """Return the streaming equivalent of `pages`."""
        return self._parsed(self.arriving_lines())

    def usable_responses(self, days: Sequence[date]) -> DataFrame:
        """Reconstruct the API responses from the downloaded pages, excluding rejected ones."""
        line, delimiter = F.col("value"), ',"_fetch":'
        suffix = F.substring_index(line, delimiter, -1)
        payload = F.concat(
            F.left(line, F.length(line) - F.length(suffix) - len(delimiter)), F.lit("}")
        )
        response = F.from_json(
            F.left(suffix, F.length(suffix) - 1), _FETCH_SCHEMA
        ).withField("payload", payload)
        responses = self.lines(days).select("run_date", F.inline(F.array(response)))
        return responses.filter(~F.col("rejected")).select(API_RESPONSES.names)

    def fetches(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the request metadata, headers, `rejected` flag and `n_cards` for each downloaded page."""
        pages = self.read(
            make_struct(_fetch=_FETCH_SCHEMA, cards=ArrayType(StringType())), days
        )
        return pages.select(
            "run_date", "_fetch.*", F.array_size("cards").alias("n_cards")
        )

    def write_responses(self, responses: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for `days` with `responses`, which must have the `rejected` and `reused` flags."""
        self._replace(
            responses.select("run_date", self._line().alias("value")), days, "text"
        )

    @staticmethod
    def _line() -> Column:
        """Serialize a response: append `_fetch` to a usable payload, or nest a rejected one in `_fetch` as a string."""
        payload = F.col("payload")
        rejected = F.col("rejected")
        fetch_json = F.to_json(
            F.struct(*_FETCH_SCHEMA.names).withField(
                "payload", F.when(rejected, payload)
            )
        )
        last_brace_pos = F.octet_length(payload) - F.octet_length(
            F.substring_index(payload, "}", -1)
        )
        unclosed_json = F.substring(payload.cast("binary"), 1, last_brace_pos - 1).cast(
            "string"
        )
        # Well-formed JSON has line breaks only between tokens, so they are safe to remove.
        has_line_breaks = payload.contains("\n") | payload.contains("\r")
        single_line = F.when(
            has_line_breaks,
            F.replace(F.replace(unclosed_json, F.lit("\n")), F.lit("\r")),
        ).otherwise(unclosed_json)
        prefix = F.when(rejected, "{").otherwise(F.concat(single_line, F.lit(",")))
        return F.concat(prefix, F.lit('"_fetch":'), fetch_json, F.lit("}"))

    @staticmethod
    def _parsed(lines: DataFrame) -> DataFrame:
        return lines.select(
            "run_date", parse_typed_cards(F.col("value"), PROJECTED_CARD).alias("cards")
        )


class FinalLayer(DatePartitionedLayer):
    """Stores one line per card, with all seven fields."""

    def cards(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read `run_date` and the card fields. A malformed record fails the job instead of becoming an all-null card."""
        return self.read(FINAL_CARD, days, mode="FAILFAST")


def _parse_dated_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    columns = [
        F.col(JSON_NAMES.get(f.name, f.name)).cast(f.dataType).alias(f.name)
        for f in schema
    ]
    return lines.select(
        date_from_file_path(F.col("_metadata.file_path")).alias("run_date"), *columns
    )


def _with_json_column_names(rows: DataFrame) -> DataFrame:
    column_field_pairs = zip(rows.columns, with_json_field_names(rows.schema))
    return rows.select(
        *(
            F.col(name).cast(field.dataType).alias(field.name)
            for name, field in column_field_pairs
        )
    )


def _stage_days(
    rows: DataFrame, staging: Location, file_format: str
) -> Iterator[tuple[date, Location]]:
    """Stage `rows` by day and yield each date and directory. Retries reuse the first successful attempt."""
    success_markers = staging.glob(f"attempt-*/{_SUCCESS_MARKER}")
    attempt_dir = (
        success_markers[0].parent
        if success_markers
        else staging / f"attempt-{uuid.uuid4().hex}"
    )
    if not success_markers:
        rows.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy("run_date").save(
            attempt_dir.path, file_format
        )
    for staged_dir in attempt_dir.glob("run_date=*"):
        _write_success_marker(staged_dir)
        yield date.fromisoformat(staged_dir.name.removeprefix("run_date=")), staged_dir


def _write_success_marker(directory: Location) -> None:
    if not (directory / _SUCCESS_MARKER).exists():
        (directory / _SUCCESS_MARKER).create()
