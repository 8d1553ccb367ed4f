"""File stream source and base classes for Structured Streaming jobs."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kilotrace.errors import InputError
from kilotrace.sources.files import Folder
from kilotrace.sources.scratch import scratch_scope
from kilotrace.sources.tables import SCHEMAS

_POLL_INTERVAL_S = 5
_UNLIMITED_FILE_AGE = "10000000d"


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files under ``path``.

    ``every`` is the trigger interval, such as ``"1 minute"``; by default a job processes the available files
    and stops. ``files_per_batch`` limits the size of each micro-batch. The oldest files are processed first.
    """

    path: str
    every: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the feed as a streaming DataFrame with the schema of the given raw table."""
        # By default Spark would skip a file that is copied in with a modification time over a week old.
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A streaming path must be a directory or a glob. Convert it to a glob so that a single file also works.
        return reader.parquet(re.sub(r"([^/]+)/?$", r"{\1}", str(self.path)))


class StreamJob(ABC):
    """A streaming job that stores tables and checkpoints in ``output_dir`` and resumes from them on restart."""

    table = "gps_points"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = str(output_dir)

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def start(self, feed: Feed) -> list[StreamingQuery]:
        """Start the job's queries in the background."""
        if not Folder(self.spark, feed.path).exists():
            raise InputError(
                f"The input {self.table} is missing: there is nothing at {feed.path}"
            )
        trigger = (
            {"processingTime": feed.every} if feed.every else {"availableNow": True}
        )
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=self.path(f"_checkpoints/{name}")
            )
            for name, writer in self.writers(feed.read(self.spark, self.table)).items()
        ]

    def run(self, feed: Feed) -> DataFrame:
        """Run until all queries finish and return the output table. If a query fails, stop the rest and raise."""
        active_queries = self.start(feed)
        try:
            while active_queries:
                for query in list(active_queries):
                    if query.awaitTermination(_POLL_INTERVAL_S):
                        active_queries.remove(query)
        finally:
            for query in active_queries:
                query.stop()
        return self.result()


class MergeJob(StreamJob):
    """A streaming job that merges each micro-batch into stored tables.

    State is kept in those tables instead of Spark's state store, so no watermark is needed and late rows are
    not dropped. Spark may replay the last batch after a restart, so :meth:`merge` must be idempotent.
    """

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw rows into the stored tables."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.merge(batch_df, batch_id)

        return {"merge": stream_df.writeStream.foreachBatch(process_batch)}
