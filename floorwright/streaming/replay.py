"""Backfill a streaming job's tables by replaying historical data in arrival order."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwright.filesystems import glob_paths, move
from floorwright.functions.times import moment
from floorwright.streaming.job import StreamJob, await_all
from floorwright.workspace import new_scratch_path, run_concurrently

DEFAULT_NUM_BATCHES = 3


def replay(
    job: StreamJob,
    arrival_col: str,
    *tables: DataFrame,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay ``tables`` through a new job in batches ordered by ``arrival_col``, and return the job's result.

    The job starts after each batch is delivered and resumes from its checkpoint, as it would under a scheduler.
    """
    if glob_paths(job.spark, job.checkpoints, "*"):
        raise FileExistsError(
            f"A stream has already run in {job.output}; replaying would count its rows again"
        )
    spark = job.spark
    boundaries = _compute_batch_boundaries(tables[0], arrival_col, batches)
    period = sum(
        (
            (F.col(arrival_col) > moment(boundary)).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    tables_by_dir = {new_scratch_path(spark): df for df in tables}

    def stage_table(landing_dir: str, df: DataFrame) -> None:
        df.withColumn("period", period).write.parquet(
            f"{landing_dir}/waiting", partitionBy="period", compression="zstd"
        )
        # Write an empty file so that at least one batch runs and the job creates its tables.
        df.limit(0).write.parquet(f"{landing_dir}/landed-none")

    run_concurrently(
        spark,
        *(
            partial(stage_table, landing_dir, df)
            for landing_dir, df in tables_by_dir.items()
        ),
    )
    for batch_index in range(len(boundaries) + 1):
        streams = []
        for landing_dir, df in tables_by_dir.items():
            for staged_path in glob_paths(
                spark, landing_dir, f"waiting/period={batch_index}"
            ):
                move(spark, staged_path, f"{landing_dir}/landed-{batch_index}")
            streams.append(
                spark.readStream.schema(df.schema).parquet(f"{landing_dir}/landed-*")
            )
        await_all(job.start(*streams))
    return job.result()


def _compute_batch_boundaries(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[datetime]:
    """Return ascending timestamps that split ``df`` into at most ``num_batches`` batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(arrival_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sorted(set(boundaries or []))
