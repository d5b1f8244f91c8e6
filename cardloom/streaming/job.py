"""Shared base class and output sink for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardloom.sources.tables import stream_table
from cardloom.storage.files import Location
from cardloom.storage.lake import Lake
from cardloom.storage.workspace import materialize, scratch_scope


class StreamJob(ABC):
    """A streaming job over the input table `source`, with its checkpoint and tables under the lake's `streams/NAME`.

    Restarting in the same directory resumes from the checkpoint. Spark replays an unfinished micro-batch with
    the same rows and batch ID, so `store` must be idempotent.
    """

    name: ClassVar[str]
    source: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, lake: Lake):
        self.lake = lake
        self.root = lake.root / "streams" / self.name

    def arrivals(self, data_dir: str) -> DataFrame:
        """Return the job's input as a streaming DataFrame."""
        return stream_table(self.lake.spark, data_dir, self.source)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of `prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches written so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. Without one, process available data and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store(batch, batch_id)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", (self.root / "checkpoint").path
        ).start()

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process all available input and return the result."""
        self.start(self.arrivals(data_dir)).awaitTermination()
        return self.result()

    def _as_table(self, batch: DataFrame) -> DataFrame:
        """Materialize the batch in the lake's session, because the streaming session does not optimize skewed joins."""
        return materialize(batch, self.lake.spark)


class BatchLog:
    """An append-only sink with one directory per micro-batch, so a replayed batch overwrites its earlier output."""

    def __init__(self, root: Location, schema: StructType | str):
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        root.make_folder()

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(self.schema.names).write.mode("overwrite").parquet(
            (self.root / f"batch={batch_id}").path
        )

    def read(self) -> DataFrame:
        return (
            self.root.spark.read.schema(self.schema)
            .parquet(self.root.path)
            .select(self.schema.names)
        )
