"""Base class for streaming jobs: root directory, checkpoint location and trigger modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paytally.storage.scratch import temporary_stages


class StreamJob(ABC):
    """A restartable streaming job that stores its tables and checkpoint under ``root``.

    State is kept in the job's own tables rather than Spark's state store. Records can arrive years
    late, so no watermark could ever evict their state. A table holds that state at no extra cost,
    and each micro-batch reads only the periods it references. Spark replays a micro-batch after a
    failure, so :meth:`apply` must be idempotent.
    """

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Jobs with zero or two inputs first build a single stream."""
        return stream.writeStream.foreachBatch(temporary_stages()(self.apply))

    def start(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a query that triggers at the given interval until it is stopped."""
        return self._start(streams, processingTime=every)

    def catch_up(self, *streams: DataFrame) -> StreamingQuery:
        """Process all new data since the last run and return the terminated query."""
        query = self._start(streams, availableNow=True)
        query.awaitTermination()
        return query

    def _start(
        self, streams: tuple[DataFrame, ...], **trigger_options
    ) -> StreamingQuery:
        checkpoint_path = f"{self.root}/_progress/{self.name}"
        writer = self.writer(*streams).option("checkpointLocation", checkpoint_path)
        return writer.trigger(**trigger_options).start()
