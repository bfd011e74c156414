"""Direct filesystem access for the few operations that Spark's readers and writers don't provide."""

import re
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Arrow's S3 options to the equivalent ``fs.s3a`` settings used by Spark.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted full paths under ``directory`` that match a glob pattern. Use only for small listings."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
    filesystem, glob = hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(glob) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not already exist."""
    (filesystem, source_path), (_, target_path) = hadoop_path(
        spark, source
    ), hadoop_path(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


@dataclass(frozen=True)
class FileRoot:
    """A root directory that tasks list, read and write directly, on any filesystem that Arrow supports.

    Attributes:
        s3_options: The session's credentials, region and endpoint for the bucket, keyed by Arrow option name.
    """

    uri: str
    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, directory: str) -> "FileRoot":
        """Resolve ``directory`` as Spark would: a path without a scheme uses the cluster's default filesystem."""
        if s3_match := re.match(r"s3[an]?://([^/]+)", directory):
            return cls(
                f"s3://{directory.partition('://')[2].rstrip('/')}",
                _get_s3_options(spark, s3_match[1]),
            )
        filesystem, path = hadoop_path(spark, directory)
        return cls(filesystem.makeQualified(path).toUri().toASCIIString())

    def contains(self, other: "FileRoot") -> bool:
        """Check whether ``other`` is this directory or is nested under it."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def open(self) -> fs.SubTreeFileSystem:
        """Open a filesystem whose paths are relative to this directory. Call once per task."""
        if not self.uri.startswith("s3://"):
            filesystem, base_path = fs.FileSystem.from_uri(self.uri)
            return fs.SubTreeFileSystem(base_path, filesystem)
        base_path = self.uri.removeprefix("s3://")
        options = self.s3_options
        if not options.keys() & {"region", "endpoint_override"}:
            options = options | {
                "region": fs.resolve_s3_region(base_path.partition("/")[0])
            }
        return fs.SubTreeFileSystem(base_path, fs.S3FileSystem(**options))


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``, using the session's credentials."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(_get_hadoop_conf(spark)), jvm_path


def _get_hadoop_conf(spark: SparkSession) -> object:
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Return Arrow's S3 options for ``bucket``. As in Hadoop, per-bucket settings override global ones."""
    hadoop_conf = _get_hadoop_conf(spark)
    options = {
        option: hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}")
        or hadoop_conf.get(f"fs.s3a.{name}")
        for option, name in _S3_SETTINGS.items()
    }
    return {option: value for option, value in options.items() if value}
