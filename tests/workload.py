"""Measure how many rows a workload shuffles and writes, using Spark's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated with ``shuffled`` and ``written`` row counts when the block exits.

    The event log is written to ``folder``, which must not already exist.
    """
    folder.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    row_counts = Counter()
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["written"] += metrics["Output Metrics"]["Records Written"]
