"""Materialize the intermediate results of a long job and clean up their shuffle files."""

from pyspark.sql import DataFrame

from floorwright.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark delete its shuffle files as soon as the write finishes.

    These shuffles are as large as the corpus. By default their files remain until the next garbage collection, so the
    disks would have to hold the shuffle data of all stages at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
