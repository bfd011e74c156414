"""Write JSON array files with explicit names, which Spark's built-in writers don't support."""

import itertools
import operator
import posixpath
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwright.filesystems import FileRoot
from floorwright.sinks.tables import store

_BUFFER_BYTES = 1 << 16

# Keys come from data, so guard against path traversal ("..") and against NULs and overlong names, which storage rejects.
_INVALID_KEY_PATTERN = r"(\A|/)\.{0,2}(/|\z)|\x00|[^/]{256}"


def write_json_arrays(
    elements: DataFrame, output_dir: str, manifest_path: str
) -> DataFrame:
    """Write one UTF-8 JSON array per ``obj_key`` under ``output_dir``, overwriting existing files.

    ``elements`` has one row per array element: ``obj_key``, ``position`` and the serialized ``json``. A row with null
    ``json`` only creates the file, which allows empty arrays. Tasks stream sorted elements into the files and never
    hold a whole file in memory. Task retries are idempotent.

    Writes and returns the manifest table at ``manifest_path``: one row per ``obj_key`` with a ``written`` flag, which
    is false if the key is not a safe relative path.
    """
    root = FileRoot.at(elements.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = root.open()
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        keys, written_flags = [], []
        for (key, writable), group in itertools.groupby(
            rows, operator.itemgetter(0, 1)
        ):
            if writable:
                _write_array(
                    filesystem, key, (text for _, _, text in group if text is not None)
                )
            keys.append(key)
            written_flags.append(writable)
        yield pa.record_batch(
            {
                "obj_key": pa.array(keys, pa.string()),
                "written": pa.array(written_flags, pa.bool_()),
            }
        )

    sorted_elements = (
        elements.repartition("obj_key")
        .sortWithinPartitions("obj_key", "position")
        .select(
            "obj_key",
            (~F.col("obj_key").rlike(_INVALID_KEY_PATTERN)).alias("writable"),
            "json",
        )
    )
    return store(
        sorted_elements.mapInArrow(write_files, "obj_key string, written boolean"),
        manifest_path,
    )


def _write_array(
    filesystem: fs.SubTreeFileSystem, key: str, elements: Iterable[str]
) -> None:
    """Write a JSON array atomically: object stores publish on close, and local writes rename a temporary file."""
    parent = posixpath.dirname(key)
    is_local = isinstance(filesystem.base_fs, fs.LocalFileSystem)
    write_path = posixpath.join(parent, f".{uuid.uuid4().hex}.tmp") if is_local else key
    if is_local:
        filesystem.base_fs.create_dir(posixpath.join(filesystem.base_path, parent))
    with filesystem.open_output_stream(
        write_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        stream.write(b"[")
        for position, element in enumerate(elements):
            stream.write(f"{',' if position else ''}{element}".encode())
        stream.write(b"]")
    if is_local:
        filesystem.move(write_path, key)
