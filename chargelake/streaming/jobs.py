"""Base class and shared file source for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargelake.schemas import DELIVERY_SCHEMA
from chargelake.sources.files import Folder
from chargelake.sources.lakehouse import Lakehouse


class StreamJob(ABC):
    """Base class for jobs that incrementally update lakehouse tables from a stream.

    State is kept in tables rather than the state store. Tables need no watermark to bound their size, so
    late rows are never dropped, and they can be pre-aggregated before a shuffle, which avoids key skew.
    Spark retries the last micro-batch after a failure, so `apply` must be idempotent.
    """

    name: str

    def __init__(self, lake: Lakehouse):
        self.lake = lake

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply stateless transformations to the streaming DataFrame, where they can prune the source scan."""
        return df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Update the tables with a micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint, triggering at interval `every` (e.g. '1 minute') or with availableNow."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.apply)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", self.lake.folder("progress", self.name).path
        ).start()


def stream_deliveries(inbox: Folder, **source_options: str) -> DataFrame:
    """Stream deliveries from Parquet files anywhere under `inbox`, regardless of file age."""
    reader = inbox.spark.readStream.schema(DELIVERY_SCHEMA)
    return reader.options(
        recursiveFileLookup="true", maxFileAge="36500d", **source_options
    ).parquet(inbox.path)
