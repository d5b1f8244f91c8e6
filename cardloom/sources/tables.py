"""Readers for the input tables, each stored as a `NAME.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardloom import schemas

TABLES = {
    "api_responses": schemas.API_RESPONSES,
    "raw_pages": schemas.RAW_PAGES,
    "final_cards": schemas.FINAL_CARDS,
    "served_cards": schemas.SERVED_CARDS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "search_terms": schemas.SEARCH_TERMS,
}

# Streams process a backlog in micro-batches of about this size, so an interruption loses at most one batch of work.
BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # The file stream source requires a directory or glob. Braces create a glob that also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
