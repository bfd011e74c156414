"""Read a directory tree of JSON files as an object store.

Spark's file sources collect the full listing on the driver and skip empty files, but an empty latest file must stop
its tenant's run. Here each task lists its own apps' directories, and only the requested files are opened.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright import schemas
from floorwright.filesystems import FileRoot
from floorwright.functions.object_keys import app_prefix

_BYTES_PER_BATCH = 32 << 20


def list_objects(apps: DataFrame, root_dir: str) -> DataFrame:
    """Recursively list the objects under the directory of each ``customer_id`` and ``app_id``."""
    root = FileRoot.at(apps.sparkSession, root_dir)

    def list_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = root.open()
        for batch in batches:
            for app in batch.to_pylist():
                selector = fs.FileSelector(
                    app["prefix"].rstrip("/"), recursive=True, allow_not_found=True
                )
                files = [
                    entry
                    for entry in filesystem.get_file_info(selector)
                    if entry.is_file
                ]
                yield pa.record_batch(
                    {
                        "obj_key": pa.array(
                            [entry.path for entry in files], pa.string()
                        ),
                        "customer_id": pa.repeat(app["customer_id"], len(files)),
                        "app_id": pa.repeat(app["app_id"], len(files)),
                        "last_modified": pa.array(
                            [entry.mtime_ns // 1000 for entry in files],
                            pa.timestamp("us"),
                        ),
                    }
                )

    prefixes = (
        apps.select("customer_id", "app_id")
        .distinct()
        .withColumn("prefix", app_prefix())
    )
    return _repartition_paths(prefixes, "prefix").mapInArrow(
        list_prefixes, schemas.OBJECT_LISTING_SCHEMA
    )


def read_objects(object_keys: DataFrame, root_dir: str) -> DataFrame:
    """Return ``obj_key`` and ``body`` for each distinct key. The body is null for a missing or non-UTF-8 file."""
    root = FileRoot.at(object_keys.sparkSession, root_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = root.open()
        for batch in batches:
            contents, buffered_bytes = {}, 0
            for key in batch["obj_key"].to_pylist():
                contents[key] = _read_bytes(filesystem, key)
                buffered_bytes += len(contents[key] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield _build_content_batch(contents)
                    contents, buffered_bytes = {}, 0
            yield _build_content_batch(contents)

    distinct_keys = _repartition_paths(
        object_keys.select("obj_key").dropna().distinct(), "obj_key"
    )
    contents = distinct_keys.mapInArrow(read_files, "obj_key string, content binary")
    return contents.select(
        "obj_key", F.try_validate_utf8(F.col("content").cast("string")).alias("body")
    )


def read_unit_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read an ad unit export in JSON Lines format.

    A malformed line fails the read: skipping it would silently shift every later unit to another ladder step.
    """
    return (
        spark.read.schema(schemas.AD_UNITS_SCHEMA).option("mode", "FAILFAST").json(path)
    )


def read_unit_lists(accounts: DataFrame, root_dir: str) -> DataFrame:
    """Read each account's saved API response, ``<customer_id>.json``, as a ``service_listings`` row."""
    keys = accounts.select(F.format_string("%d.json", "customer_id").alias("obj_key"))
    customer_id = F.substring_index("obj_key", ".", 1).cast("bigint")
    page_columns = {
        "customer_id": customer_id,
        "page_id": customer_id,
        "stage": F.lit("saved"),
        "status_code": F.lit(200),
    }
    return read_objects(keys, root_dir).withColumns(page_columns).drop("obj_key")


def _repartition_paths(paths: DataFrame, column: str) -> DataFrame:
    """Repartition across all cores. Paths are tiny relative to their I/O, so sizing by bytes would leave most idle."""
    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism, column)


def _read_bytes(filesystem: fs.FileSystem, key: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(key, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def _build_content_batch(contents: dict[str, bytes | None]) -> pa.RecordBatch:
    keys = pa.array(list(contents), pa.string())
    bodies = pa.array(list(contents.values()), pa.binary())
    return pa.record_batch({"obj_key": keys, "content": bodies})
