"""Price forecasts based on the request log or on historical percentile files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.object_keys import newest_first
from floorwright.functions.prices import clamp, to_cpm
from floorwright.functions.times import whole_hours_between
from floorwright.models.price_levels import (
    DEFAULT_HOLDOUT_START,
    PriceLevels,
    is_held_out,
)
from floorwright.operators.listing import find_hot_apps, with_feeds
from floorwright.operators.quantiles import exact_quantiles
from floorwright.operators.records import (
    is_valid_snapshot,
    get_min_medians,
    parse_all_snapshots,
)
from floorwright.operators.requests import is_paid, get_known_country_requests
from floorwright.operators.skew import salted_join
from floorwright.operators.tenants import fan_out_to_tenants
from floorwright.schemas import DECILES, FEED, MARKET_KEY, PRICE_COLUMNS
from floorwright.sinks.tables import Table
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize, new_shared_path

# Exponentiating log values beyond this magnitude would overflow or underflow a double.
_MAX_LOG = 700
_RESIDUAL_STEP = 0.01

_HALF_LIFE_HOURS = 14 * 24
_MAX_LOG_DEVIATION = 0.4


class PercentileModel:
    """Models a market's deciles as its price level times the deciles of the price-to-level ratio across all sales.

    Cold-start apps get a wider spread, measured against a level based only on ad type and country.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._levels = PriceLevels(spark, folder)
        self._spreads = Table(spark, f"{folder}/spreads")

    def fit(self, sales: DataFrame) -> "PercentileModel":
        """Fit the model on paid requests and save it."""
        with_levels = self._levels.fit(sales).beside(sales)

        def price_ratio(level_col: str) -> Column:
            return _safe_exp(
                F.rint((F.ln("revenue") - F.col(level_col)) / _RESIDUAL_STEP)
                * _RESIDUAL_STEP
            )

        ratios = F.create_map(
            F.lit(False),
            price_ratio("level"),
            F.lit(True),
            price_ratio("newcomer_level"),
        )
        counts = (
            with_levels.select(F.explode(ratios).alias("newcomer", "ratio"))
            .groupBy("newcomer", "ratio")
            .count()
        )
        self._spreads.replace(
            exact_quantiles(
                materialize(counts), ["newcomer"], "ratio", DECILES, weight="count"
            )
        )
        return self

    def predict(self, markets: DataFrame) -> DataFrame:
        """Return ``markets`` with the predicted ``p10`` to ``p90``, in dollars per ad."""
        with_levels = self._levels.add_levels(markets).withColumn(
            "newcomer", F.col("level") == F.col("newcomer_level")
        )
        prices = [
            _safe_exp(F.col("level") + F.zeroifnull(F.ln(name))).alias(name)
            for name in PRICE_COLUMNS
        ]
        return with_levels.join(self._spreads.read(), "newcomer", "left").select(
            *markets.columns, *prices
        )


def price_percentile_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hold_out_from: datetime = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Fit the model on pre-holdout sales, save it, and predict price deciles for every market with holdout sales."""
    model_dir = (
        f"{output or new_shared_path(spark, 'percentile-model')}/percentile_model"
    )
    inputs = InputTables(spark, data_dir)

    def get_sales(period_filter: Column) -> DataFrame:
        return get_known_country_requests(
            inputs.requests.filter(is_paid() & period_filter),
            inputs.countries,
            "revenue",
        )

    def count_by_market(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(MARKET_KEY).agg(F.count("*").alias(count_col))

    train_sales = materialize(get_sales(~is_held_out(hold_out_from)))
    PercentileModel(spark, model_dir).fit(train_sales)
    markets = (
        count_by_market(train_sales, "train_samples")
        .join(
            count_by_market(get_sales(is_held_out(hold_out_from)), "test_samples"),
            MARKET_KEY,
            "right",
        )
        .fillna(0, "train_samples")
    )
    return PercentileModel(spark, model_dir).predict(markets)


def median_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's median CPM in a tenant's latest valid file from its older files, alongside the actual.

    The forecast is a fallback for late or corrupt files. ``previous_cpm`` is the baseline of reusing the previous file.
    """
    inputs = InputTables(spark, data_dir)
    valid_snapshots = materialize(
        parse_all_snapshots(inputs.objects).filter(is_valid_snapshot()).drop("body")
    )
    hot_apps = find_hot_apps(valid_snapshots)
    files = with_feeds(valid_snapshots, inputs.tenants, hot_apps).select(
        *FEED, "obj_key", "last_modified"
    )
    latest_keys = files.groupBy(FEED).agg(
        F.min_by("obj_key", F.struct(*newest_first())).alias("newest_key")
    )
    with_latest_key = salted_join(
        files, latest_keys, FEED, spread_by="obj_key", hot=hot_apps
    )
    medians = materialize(
        with_latest_key.join(get_min_medians(valid_snapshots), "obj_key")
    )
    is_latest = F.col("obj_key") == F.col("newest_key")
    actuals = medians.filter(is_latest).select(
        *MARKET_KEY, to_cpm(F.col("p50")).alias("actual_cpm")
    )
    forecasts = (
        forecast_medians(medians.filter(~is_latest))
        .filter(F.col("history") >= 2)
        .join(actuals, MARKET_KEY)
    )
    columns = [*MARKET_KEY, "history", "actual_cpm", "previous_cpm", "forecast_cpm"]
    return fan_out_to_tenants(forecasts.select(columns), inputs.tenants)


def forecast_medians(medians: DataFrame) -> DataFrame:
    """Forecast each market's median as a recency-weighted geometric mean of its historical ``p50``.

    Outliers are first clamped to within about 50% of the median, because files occasionally contain prices a thousand
    times too high.
    """
    log_price = F.ln("p50")
    log_median = F.col("centre")
    market_stats = medians.groupBy(MARKET_KEY).agg(
        F.percentile_approx(log_price, 0.5).alias("centre"),
        F.max("last_modified").alias("latest"),
    )
    weight = F.pow(
        0.5,
        whole_hours_between(F.col("last_modified"), F.col("latest")) / _HALF_LIFE_HOURS,
    )
    clamped_log_price = clamp(
        log_price, log_median - _MAX_LOG_DEVIATION, log_median + _MAX_LOG_DEVIATION
    )
    return (
        salted_join(medians, market_stats, MARKET_KEY, spread_by="obj_key")
        .groupBy(MARKET_KEY)
        .agg(
            F.count("*").alias("history"),
            to_cpm(F.min_by("p50", F.struct(*newest_first()))).alias("previous_cpm"),
            to_cpm(_safe_exp(F.sum(weight * clamped_log_price) / F.sum(weight))).alias(
                "forecast_cpm"
            ),
        )
    )


def _safe_exp(log_value: Column) -> Column:
    return F.exp(clamp(log_value, -_MAX_LOG, _MAX_LOG))
