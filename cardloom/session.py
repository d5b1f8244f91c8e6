"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that are fixed when the application starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark tracks only average shuffle block sizes, which would hide skewed join keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries run in separate sessions; let them share Python workers and generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Card text compresses tenfold and is costly to parse and match, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Let date-partitioned writes keep one file open per partition to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streams that accept arbitrarily late data have unbounded state, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` and spark-submit options take precedence over `DEFAULTS`."""
    builder = SparkSession.builder.appName("cardloom").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
