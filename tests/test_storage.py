"""Tests for table storage, JSON files and scratch space."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from floorwright.filesystems import FileRoot
from floorwright.sinks.json_files import write_json_arrays
from floorwright.sinks.tables import Table
from floorwright.sources.folder import read_objects
from floorwright.workspace import (
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_folder,
    run_concurrently,
)
from tests.compare import collect_sorted_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_failed_write_preserves_existing_data(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped midway"):
        Table(spark, str(tmp_path)).replace(
            spark.range(9).withColumn("key", F.raise_error("stopped midway") + 1)
        )
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [("a", 1)]


def test_files_without_success_marker_are_ignored(spark, tmp_path):
    table = (
        Table(spark, str(tmp_path))
        .append(make_key_value_df(spark, ("a", 1)))
        .append(make_key_value_df(spark, ("b", 2)))
    )
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert collect_sorted_rows(
        table.append(make_key_value_df(spark, ("c", 3))).read()
    ) == [("a", 1), ("c", 3)]


def test_versioned_append_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version, key in [(0, "a"), (1, "b"), (1, "b"), (0, "a")]:
        table.append(make_key_value_df(spark, (key, version)), version)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 1)]


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), keys=["key"], compact_after=2)
    table.upsert(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1))).upsert(
        make_key_value_df(spark, ("a", 3))
    )
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1)]
    table.upsert(make_key_value_df(spark, ("b", 4), ("c", 4)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert collect_sorted_rows(Table(spark, str(tmp_path), keys=["key"]).read()) == [
        ("a", 3),
        ("b", 4),
        ("c", 4),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 3), ("b", 1)]
    assert collect_sorted_rows(table.written_in(2)) == [("b", 4), ("c", 4)]


def test_table_keyed_by_partition_columns_avoids_read_shuffle_and_rewrites(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), keys=["key"], partition_by=["key"]).upsert(
        make_key_value_df(spark, ("a", 0), ("b", 0))
    )
    unchanged_files = {file for file in table.read().inputFiles() if "key=b" in file}
    for value in range(1, 18):
        table.upsert(
            spark.range(1).select(F.lit("a").alias("key"), F.lit(value).alias("value"))
        )
    actual_df = table.upsert(make_key_value_df(spark)).read()
    assert collect_sorted_rows(actual_df, "key", "value") == [("a", 17), ("b", 0)]
    assert (
        unchanged_files < set(actual_df.inputFiles())
        and len(list(tmp_path.glob("*/key=b"))) == 1
    )
    assert "Exchange" not in actual_df._jdf.queryExecution().executedPlan().toString()


def test_session_s3_settings_propagate_to_file_root(spark):
    # These are dummy credentials; no network requests are made.
    session = spark.newSession()
    settings = {
        "access.key": "key",
        "secret.key": "secret",
        "endpoint.region": "eu-north-1",
        "bucket.b.access.key": "own",
    }
    for name, value in settings.items():
        session.conf.set(f"fs.s3a.{name}", value)
    default_root = FileRoot.at(session, "s3a://a/some/folder/")
    override_root = FileRoot.at(session, "s3a://b")
    assert default_root.s3_options == {
        "access_key": "key",
        "secret_key": "secret",
        "region": "eu-north-1",
    }
    assert override_root.s3_options == default_root.s3_options | {"access_key": "own"}
    assert (default_root.open().base_path, default_root.open().base_fs.region) == (
        "a/some/folder/",
        "eu-north-1",
    )
    assert "secret" not in repr(default_root)


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    assert (
        Table(spark, str(tmp_path))
        .read(like=make_key_value_df(spark, ("a", 1)))
        .isEmpty()
    )


def test_write_json_arrays_preserves_order_and_rejects_paths_outside_root(
    spark, tmp_path
):
    elements = [
        ("a/b.json", position, json.dumps(f"é{position}", ensure_ascii=False))
        for position in [10, 2, 1]
    ]
    elements += [(key, 0, "1") for key in ["../escaped.json", "/rooted.json"]]
    root = tmp_path / "files/root"
    elements_df = spark.createDataFrame(elements, ["obj_key", "position", "json"])
    manifest_df = write_json_arrays(elements_df, str(root), str(tmp_path / "manifest"))
    assert collect_sorted_rows(manifest_df) == [
        ("../escaped.json", False),
        ("/rooted.json", False),
        ("a/b.json", True),
    ]
    assert [path for path in root.parent.rglob("*") if path.is_file()] == [
        root / "a/b.json"
    ]
    assert json.loads((root / "a/b.json").read_bytes()) == ["é1", "é2", "é10"]


def test_missing_and_undecodable_files_have_null_body(spark, tmp_path):
    (tmp_path / "empty").write_bytes(b"")
    (tmp_path / "latin").write_bytes("é".encode("latin-1"))
    keys_df = spark.createDataFrame(
        [("empty",), ("gone",), ("latin",), (None,)], ["obj_key"]
    )
    assert collect_sorted_rows(read_objects(keys_df, str(tmp_path))) == [
        ("empty", ""),
        ("gone", None),
        ("latin", None),
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_dirs = [
            *map(get_table_dir, materialize_all(spark.range(1), spark.range(2)))
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_cluster_never_falls_back_to_local_directory():
    def make_cluster_session(**settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session())


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
