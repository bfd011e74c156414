"""Parquet tables with atomic commits, on any storage that Spark can write to.

Every write goes to a new directory, ``commit=<version>-<kind>-<token>``, and is committed once Spark writes its
``_SUCCESS`` marker. Nothing is overwritten or deleted, so a failed job leaves the previous version readable and
its partial output is never read. A table supports only one writer at a time.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from floorwright.filesystems import glob_paths
from floorwright.operators.rows import create_empty_df
from floorwright.operators.skew import salted_join

_COMMIT = "commit"
_FULL, _DELTA = "full", "delta"

# Each open file buffers a row group in memory. A task that exceeds the writer limit sorts its remaining rows instead.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 64
_CONCURRENT_ROW_GROUP_BYTES = 4 << 20

_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class Table:
    """A versioned Parquet table.

    The write methods take an optional ``version``; writing a version that the table already has is a no-op. Streams
    pass their batch id, which makes batch replays idempotent.

    Args:
        keys: The key columns for `upsert`. A key may have many rows; they are replaced together.
        partition_by: Partition columns, which allow partition pruning. If they equal ``keys``, the directory names
            identify the current rows, so reads need no shuffle and the table needs no compaction.
        compact_after: How many upserts readers may have to merge before the next one triggers compaction.
        gather: Whether to shuffle and sort the rows by ``partition_by``, which gives the fewest files. Otherwise each
            task writes directly to a file in every partition, which suits large rows in few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
        gather: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.compact_after = compact_after
        self.gather = gather
        self._schema: StructType | None = None

    def replace(self, df: DataFrame, version: int | None = None) -> "Table":
        """Replace the table's contents with ``df``."""
        return self._write(df, _FULL, version)

    def append(self, df: DataFrame, version: int | None = None) -> "Table":
        """Append ``df`` to a table without keys."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; use upsert")
        return self._write(df, _DELTA, version)

    def upsert(self, df: DataFrame, version: int | None = None) -> "Table":
        """Replace all stored rows for each key in ``df``. The cost scales with ``df``, not with the table size."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys; use append")
        self._write(df, _DELTA, version)
        needs_compaction = (
            self.keys != self.partition_by
            and len(self._live_commits()) > self.compact_after
        )
        return self.compact() if needs_compaction else self

    def compact(self) -> "Table":
        """Rewrite the table as one full commit so that readers skip the earlier ones. The version is unchanged."""
        self._save(self.read(), _FULL, self.next_version() - 1)
        return self

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current contents, or the contents prior to version ``before``.

        If there are no commits by then, return an empty DataFrame with the schema of ``like``, or raise if it is omitted.
        """
        commits = self._live_commits(before)
        if not commits and like is not None:
            return create_empty_df(self.spark, like.schema)
        if (
            self.keys
            and self.keys == self.partition_by
            and (partitions := self._newest_partitions(commits))
        ):
            return self._scan(partitions).drop(_COMMIT)
        df = self._scan([commit.folder for commit in commits])
        columns = df.drop(_COMMIT).columns
        if self.keys and len(commits) > 1:
            latest_commits = df.groupBy(self.keys).agg(F.max(_COMMIT).alias(_COMMIT))
            df = salted_join(
                df,
                latest_commits,
                [*self.keys, _COMMIT],
                "semi",
                spread_by=F.struct(*columns),
            )
        return df.select(columns)

    def read_with_replaced(self, before: int, like: DataFrame) -> DataFrame:
        """Read without the shuffles that `read` uses to merge commits, for callers that group by key anyway.

        The result may include superseded rows. The current rows are those with the latest ``commit`` for their key.
        """
        if commits := self._live_commits(before):
            return self._scan([commit.folder for commit in commits])
        return create_empty_df(
            self.spark, StructType([*like.schema, StructField(_COMMIT, StringType())])
        )

    def written_in(self, version: int) -> DataFrame:
        """Return only the rows written in ``version``."""
        paths = [
            commit.folder for commit in self._commits() if commit.version == version
        ]
        return self._scan(paths[:1]).drop(_COMMIT)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits())

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has no commits."""
        return max((commit.version for commit in self._commits()), default=-1) + 1

    def _write(self, df: DataFrame, kind: str, version: int | None) -> "Table":
        self._schema = df.schema
        next_version = self.next_version()
        if version is None or version >= next_version:
            self._save(df, kind, next_version if version is None else version)
        return self

    def _save(self, df: DataFrame, kind: str, version: int) -> None:
        if self.partition_by and self.gather:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        commit_dir = (
            f"{self.path}/{_COMMIT}={version:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        )
        if self.gather:
            writer.parquet(commit_dir, partitionBy=self.partition_by)
        else:
            with _enable_concurrent_writers(df.sparkSession):
                writer = writer.option(
                    "parquet.block.size", _CONCURRENT_ROW_GROUP_BYTES
                )
                writer.parquet(commit_dir, partitionBy=self.partition_by)
        _log.info("Stored version %d of %s", version, self.path)

    def _newest_partitions(self, commits: list[_Commit]) -> list[str]:
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        latest_dirs = {}
        for commit in commits:
            for partition_dir in glob_paths(self.spark, commit.folder, pattern):
                latest_dirs[partition_dir.removeprefix(commit.folder)] = partition_dir
        return list(latest_dirs.values())

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is None:
            return reader.parquet(*paths)
        return reader.schema(
            StructType([*self._schema, StructField(_COMMIT, StringType())])
        ).parquet(*paths)

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in glob_paths(self.spark, self.path, f"{_COMMIT}=*/_SUCCESS"):
            commit_dir = marker.rpartition("/")[0]
            version, kind, _ = commit_dir.rpartition("=")[2].split("-")
            commits.append(_Commit(int(version), kind, commit_dir))
        return commits

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        commits = [
            commit
            for commit in self._commits()
            if before is None or commit.version < before
        ]
        last_full_idx = max(
            (idx for idx, commit in enumerate(commits) if commit.kind == _FULL),
            default=0,
        )
        return commits[last_full_idx:]


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    return Table(df.sparkSession, path, partition_by=partition_by).replace(df).read()


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers. The setting is session-wide, but never changes which rows are written."""
    previous_value = spark.conf.get(_MAX_WRITERS_CONF)
    spark.conf.set(_MAX_WRITERS_CONF, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_value)
