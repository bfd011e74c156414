"""Running aggregates of the request stream.

Each batch is deduplicated against the requests seen so far and added to the stored totals. A watermark would drop
a file that arrives days late; this approach counts it exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorwright.functions.text import has_text
from floorwright.functions.times import hour_start, moment
from floorwright.operators.quantiles import merge_sketches, sketch_deciles, value_sketch
from floorwright.operators.requests import YIELD_COLUMNS, is_paid, yield_aggregates
from floorwright.schemas import MARKET_KEY
from floorwright.sources.inputs import InputTables
from floorwright.streaming.job import StreamJob, is_within_max_delay
from floorwright.streaming.replay import replay
from floorwright.workspace import new_shared_path

_UNIT_HOUR_KEY = ["ad_unit_id", "hour_start"]


class HourlyUnitYield(StreamJob):
    """Maintains ``hourly_yield`` per ad unit; requests with no unit or implausible timestamps go to ``set_aside``."""

    def __init__(self, spark: SparkSession, output: str, interval: str | None = None):
        super().__init__(spark, output, interval)
        self.seen = self._log("seen_requests", "received_at")
        self.hourly_yield = self._table("hourly_yield", keys=_UNIT_HOUR_KEY)
        self.set_aside = self._table("set_aside", keys=["request_id"])

    def start(self, requests: DataFrame) -> list[StreamingQuery]:
        is_valid = F.col("ad_unit_id").isNotNull() & is_within_max_delay()
        hour = hour_start(F.col("requested_at")).alias("hour_start")
        valid_requests = requests.filter(is_valid).select(
            "request_id", "received_at", "ad_unit_id", hour, "revenue"
        )
        return [
            self._each_batch("hourly_yield", valid_requests, self._add),
            self._each_batch("set_aside", requests.filter(~is_valid), self._set_aside),
        ]

    def result(self) -> DataFrame:
        """Return requests, paid requests, revenue and fill rate per unit and hour, including incomplete hours."""
        return self.hourly_yield.read()

    def _add(self, requests: DataFrame, batch_id: int) -> None:
        new_requests = self.seen.first_deliveries(requests, batch_id, "request_id")
        partial_totals = new_requests.groupBy(_UNIT_HOUR_KEY).agg(*yield_aggregates())
        existing = self.hourly_yield.read(before=batch_id, like=partial_totals).select(
            partial_totals.columns
        )
        if min_hour := new_requests.agg(F.min("hour_start")).first()[0]:
            partial_totals = partial_totals.union(
                existing.filter(F.col("hour_start") >= moment(min_hour)).join(
                    partial_totals, _UNIT_HOUR_KEY, "semi"
                )
            )
        totals = partial_totals.groupBy(_UNIT_HOUR_KEY).agg(
            *(F.sum(name).alias(name) for name in YIELD_COLUMNS)
        )
        self.hourly_yield.upsert(
            totals.withColumn("fill_rate", F.col("paid") / F.col("requests")), batch_id
        )

    def _set_aside(self, requests: DataFrame, batch_id: int) -> None:
        self.set_aside.upsert(requests.distinct(), batch_id)


class RunningPercentiles(StreamJob):
    """Maintains approximate revenue ``percentiles`` and their compact quantile sketch per feed and country."""

    def __init__(self, spark: SparkSession, output: str, interval: str | None = None):
        super().__init__(spark, output, interval)
        self.seen = self._log("seen_requests", "received_at")
        self.percentiles = self._table("percentiles", keys=MARKET_KEY)

    def start(self, requests: DataFrame) -> list[StreamingQuery]:
        paid_requests = requests.filter(is_paid() & has_text("country")).select(
            "request_id", "received_at", *MARKET_KEY, "revenue"
        )
        return [self._each_batch("percentiles", paid_requests, self._add)]

    def result(self) -> DataFrame:
        """Return the exact paid request count and approximate revenue deciles per feed and country."""
        return self.percentiles.read().drop("sketch")

    def _add(self, paid_requests: DataFrame, batch_id: int) -> None:
        new_requests = self.seen.first_deliveries(paid_requests, batch_id, "request_id")
        batch_sketches = new_requests.groupBy(MARKET_KEY).agg(
            F.count("*").alias("samples"), value_sketch("revenue").alias("sketch")
        )
        existing = self.percentiles.read(before=batch_id, like=batch_sketches).select(
            batch_sketches.columns
        )
        sketches = batch_sketches.union(
            existing.join(
                new_requests.select(MARKET_KEY).distinct(), MARKET_KEY, "semi"
            )
        )
        merged = sketches.groupBy(MARKET_KEY).agg(
            F.sum("samples").alias("samples"), merge_sketches("sketch").alias("sketch")
        )
        self.percentiles.upsert(merged.select("*", *sketch_deciles("sketch")), batch_id)


def stream_hourly_unit_yield(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track fill rate and revenue per ad unit and hour as requests arrive, to detect bad floors quickly."""
    job = HourlyUnitYield(spark, output or new_shared_path(spark, "hourly-yield"))
    return replay(job, "received_at", InputTables(spark, data_dir).requests)


def stream_running_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update approximate price percentiles per feed and country, without rereading earlier requests."""
    job = RunningPercentiles(
        spark, output or new_shared_path(spark, "running-percentiles")
    )
    requests = InputTables(spark, data_dir).requests.select(
        "request_id", "received_at", *MARKET_KEY, "revenue"
    )
    return replay(job, "received_at", requests)
