"""A log of processed stream rows, partitioned by day so that a micro-batch reads only the partitions it needs."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorwright.filesystems import glob_paths
from floorwright.functions.times import moment
from floorwright.operators.rows import create_empty_df
from floorwright.workspace import materialize


@dataclass(frozen=True)
class DayPartitionedLog:
    """An append-only log partitioned by the date of the ``time`` column. Rows of any age can be added or read.

    A batch retried after a restart appends its rows again, so readers must tolerate duplicates.
    """

    spark: SparkSession
    path: str
    time: str

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, sorted by time so that time filters can skip most of a file."""
        with_metadata = df.withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "day": F.to_date(self.time)}
        )
        sorted_rows = with_metadata.sortWithinPartitions("day", self.time)
        sorted_rows.write.parquet(
            self.path, mode="append", partitionBy="day", compression="zstd"
        )

    def read(self, days: Iterable[date], before: int, like: DataFrame) -> DataFrame:
        """Read the rows for ``days`` where ``batch_id < before``, using the schema of ``like`` plus ``batch_id``."""
        schema = StructType([*like.schema]).add("batch_id", "long")
        partition_paths = [
            path
            for day in sorted(set(days))
            for path in glob_paths(self.spark, self.path, f"day={day}")
        ]
        if not partition_paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*partition_paths)
            .filter(F.col("batch_id") < before)
        )

    def first_deliveries(
        self, batch: DataFrame, batch_id: int, key: str, *extra_columns: str
    ) -> DataFrame:
        """Deduplicate ``batch`` by ``key``, both within the batch and against earlier batches.

        Rows sharing a key must be identical. Logs the key, the time and ``extra_columns``.
        """
        days, unseen = self._unseen(batch, batch_id, key, arrival=self.time)
        if not days:
            return unseen
        new_rows = materialize(unseen)
        self.add(new_rows.select(key, self.time, *extra_columns), batch_id)
        return new_rows

    def add_first_deliveries(
        self, batch: DataFrame, batch_id: int, key: str, arrival: str
    ) -> DataFrame:
        """Deduplicate like `first_deliveries`, but log full rows and read them back, avoiding a second write.

        Only logged rows within the batch's ``arrival`` time range are checked for duplicates. A unique attempt ID
        distinguishes this call's rows from those the same batch wrote before a restart.
        """
        days, unseen = self._unseen(batch, batch_id, key, arrival)
        if not days:
            return unseen
        attempt_id = F.lit(uuid.uuid4().hex)
        tagged = unseen.withColumn("attempt", attempt_id)
        self.add(tagged, batch_id)
        return (
            self.read(days, batch_id + 1, like=tagged)
            .filter(F.col("attempt") == attempt_id)
            .select(batch.columns)
        )

    def _unseen(
        self, batch: DataFrame, batch_id: int, key: str, arrival: str
    ) -> tuple[list[date], DataFrame]:
        """Return the distinct days in ``batch`` and one row for each key not logged by an earlier batch."""
        days, min_arrival, max_arrival = batch.agg(
            F.collect_set(F.to_date(self.time)), F.min(arrival), F.max(arrival)
        ).first()
        if not days:
            return days, create_empty_df(self.spark, batch.schema)
        logged = self.read(days, batch_id, like=batch.select(key, arrival))
        seen = logged.filter(
            F.col(arrival).between(moment(min_arrival), moment(max_arrival))
        )
        return days, batch.dropDuplicates([key]).join(
            seen.select(key), key, "anti"
        ).select(batch.columns)
