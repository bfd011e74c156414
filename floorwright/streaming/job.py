"""Base class and helpers for streaming jobs: checkpoints, exactly-once tables, and late and duplicate row handling."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorwright.functions.times import hours
from floorwright.sinks.tables import Table
from floorwright.streaming.day_log import DayPartitionedLog
from floorwright.workspace import scratch_scope

MAX_DELAY_HOURS = 24

_POLL_SECONDS = 5


class StreamJob(ABC):
    """A streaming job that stores all of its tables and checkpoints under ``output``.

    To resume, restart the job with the same directory. Spark retries the unfinished batch with its original ID, and
    tables that have already committed that ID skip the write, so no rows are lost or duplicated.

    Args:
        interval: Trigger interval, such as ``"10 minutes"``. If omitted, the job processes all available input and
            terminates, which suits scheduled runs.
    """

    def __init__(self, spark: SparkSession, output: str, interval: str | None = None):
        self.spark = spark
        self.output = output
        self.checkpoints = f"{output}/checkpoints"
        self.interval = interval

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _table(
        self, name: str, keys: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.output}/{name}", keys, partition_by)

    def _log(self, name: str, time_column: str) -> DayPartitionedLog:
        return DayPartitionedLog(self.spark, f"{self.output}/{name}", time_column)

    def _each_batch(
        self, name: str, rows: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.trigger(**trigger).foreachBatch(handle_batch)
        return writer.start(checkpointLocation=f"{self.checkpoints}/{name}")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def is_within_max_delay() -> Column:
    """Return whether a row's event time and ingestion time are within `MAX_DELAY_HOURS` of each other."""
    return F.abs(F.col("received_at") - F.col("requested_at")) <= hours(MAX_DELAY_HOURS)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage stays intact, so a lost executor only costs recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
