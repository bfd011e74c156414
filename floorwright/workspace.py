"""Helpers for managing scratch storage shared by all executors and running independent job steps concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from floorwright.filesystems import hadoop_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")
_scratch_roots: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="floorwright-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing `scratch_scope` ends, or else on application exit."""
    folder = f"{_get_scratch_root(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"
    _scratch_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a Parquet table in the shared folder and return a scan of it.

    The table survives executor loss. It also gives the optimizer accurate size statistics, so the result is broadcast
    only when it is below the session's threshold, and enables column pruning for each consumer.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run `materialize` on several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every path allocated by `new_scratch_path` in the block. Write out all results before exiting."""
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            fs, path = hadoop_path(spark, folder)
            fs.delete(path, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that one step's straggler tasks don't leave the cluster idle.

    Returns their results in order. If a step fails, its error is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _get_scratch_root(spark: SparkSession, shared_folder: str) -> str:
    """Return this process's scratch root under ``shared_folder``, creating it on first use."""
    if shared_folder not in _scratch_roots:
        root = new_shared_path(spark, "scratch")
        fs, path = hadoop_path(spark, root)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _scratch_roots[shared_folder] = root
    return _scratch_roots[shared_folder]
