"""Fit a left-censored log-normal bid distribution per market, accounting for unobserved bids below the floor.

Parameterized by ``scale = 1 / sigma`` and ``shift = mu / sigma``, the log-likelihood is strictly concave (Olsen, 1978),
so Newton's method finds its unique maximum. Most iterations run in NumPy on a bounded number of floor buckets per
market. This only provides a warm start: the final iterations are Spark aggregations over the exact floors.

Log prices are standardized per market, so that the observed values have mean 0 and variance 1.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.prices import price_bucket
from floorwright.operators.requests import (
    applied_floor,
    is_paid,
    get_known_country_requests,
)
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.rules import IMPRESSIONS_PER_CPM
from floorwright.schemas import MARKET_KEY
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize

MIN_DISTINCT_PRICES = 10

_WARM_START_BUCKETS_PER_DOUBLING = 1 << 10
_MAX_WARM_START_STEPS = 200
_MAX_EXACT_STEPS = 50

# Convergence threshold on a step's log-likelihood gain per request. The remaining error is of similar magnitude.
_TOLERANCE = 1e-13

_MIN_SPREAD = 1e-15
_FIT_SCHEMA = "scale double, shift double, gain double"

# The normal CDF is evaluated with a series expansion for |z| up to this value, and a continued fraction beyond it.
_TAIL_START = 2.5
_EXPANSION_TERMS = 60


def censored_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's median bid and spread from its sale prices and the floors of its unsold requests."""
    inputs = InputTables(spark, data_dir)
    observed = get_known_country_requests(
        inputs.requests.filter(is_paid()), inputs.countries, "revenue"
    )
    censored = inputs.requests.filter(~is_paid() & applied_floor().isNotNull())
    return fit_censored_prices(
        observed, get_known_country_requests(censored, inputs.countries, "floor_cpm")
    )


def fit_censored_prices(observed: DataFrame, censored: DataFrame) -> DataFrame:
    """Fit ``median_cpm`` and ``sigma`` per market from bids observed as ``revenue`` or censored below ``floor_cpm``.

    Raises ``ArithmeticError`` if any market's fit doesn't converge.
    """
    log_cpm = F.ln("revenue") + math.log(IMPRESSIONS_PER_CPM)
    bid_stats = observed.groupBy(MARKET_KEY).agg(
        F.count("*").alias("observed"),
        F.count_distinct("revenue").alias("distinct_prices"),
        F.avg(log_cpm).alias("mean"),
        F.greatest(F.stddev_pop(log_cpm), F.lit(_MIN_SPREAD)).alias("spread"),
    )
    floors = materialize(
        censored.groupBy(*MARKET_KEY, "floor_cpm").agg(F.count("*").alias("requests"))
    )
    hot_keys = HotKeys.of(floors, MARKET_KEY)
    markets = materialize(
        _starts(
            bid_stats.filter(F.col("distinct_prices") >= MIN_DISTINCT_PRICES), floors
        )
    )
    has_converged = F.col("fit.gain") < _TOLERANCE * (
        1 + F.col("censored") / F.col("observed")
    )
    converged = [markets.filter("censored = 0")]
    active = markets.filter("censored > 0")
    while not active.isEmpty():
        if len(converged) > _MAX_EXACT_STEPS:
            raise ArithmeticError(
                f"The price fit of {active.select(MARKET_KEY).first()} doesn't converge"
            )
        markets = materialize(_run_exact_newton_step(active, floors, hot_keys))
        converged.append(markets.filter(has_converged))
        active = markets.filter(~has_converged)
    sigma = F.col("spread") / F.col("fit.scale")
    median = F.exp(F.col("mean") + sigma * F.col("fit.shift"))
    fitted = reduce(DataFrame.unionByName, converged)
    return fitted.select(
        *MARKET_KEY,
        "observed",
        "censored",
        median.alias("median_cpm"),
        sigma.alias("sigma"),
    )


def _starts(bid_stats: DataFrame, floors: DataFrame) -> DataFrame:
    """Add each market's ``censored`` bid count and a warm-start ``fit`` that approximates floors by bucket means."""
    requests = F.sum("requests")
    buckets = (
        floors.groupBy(
            *MARKET_KEY,
            price_bucket(F.col("floor_cpm"), _WARM_START_BUCKETS_PER_DOUBLING),
        )
        .agg(
            (F.sum(F.ln("floor_cpm") * F.col("requests")) / requests).alias("bound"),
            requests.alias("requests"),
        )
        .groupBy(MARKET_KEY)
        .agg(
            requests.alias("censored"),
            F.collect_list(F.struct("bound", "requests")).alias("bands"),
        )
    )
    standardized = F.transform(
        F.coalesce("bands", F.array()),
        lambda x: F.struct(
            (x["bound"] - F.col("mean")) / F.col("spread"),
            x["requests"] / F.col("observed"),
        ),
    )
    fit = F.arrow_udf(_fit_bucketed_prices, _FIT_SCHEMA)(standardized)
    return (
        bid_stats.join(buckets, MARKET_KEY, "left")
        .fillna(0, "censored")
        .withColumn("fit", fit)
        .drop("bands")
    )


def _run_exact_newton_step(
    markets: DataFrame, floors: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    bound = (F.ln("floor_cpm") - F.col("mean")) / F.col("spread")
    weight = F.col("requests") / F.col("observed")
    z = F.col("fit.scale") * bound - F.col("fit.shift")
    derivatives = F.arrow_udf(_log_cdf_derivatives_arrow, "slope double, bend double")(
        z
    )
    joined = salted_join(
        floors, markets, MARKET_KEY, spread_by="floor_cpm", hot=hot_keys
    ).withColumn("at", derivatives)
    sums = F.array(
        *(
            F.sum(weight * term)
            for term in _censored_derivative_terms(
                bound, F.col("at.slope"), F.col("at.bend")
            )
        )
    )
    aggregated = joined.groupBy(markets.columns).agg(sums.alias("sums"))
    return aggregated.withColumn(
        "fit",
        F.arrow_udf(_newton_step_arrow, _FIT_SCHEMA)("fit.scale", "fit.shift", "sums"),
    ).drop("sums")


def _censored_derivative_terms(bound, slope, curvature) -> tuple:
    """Return one censored bid's terms in the log-likelihood gradient and Hessian. Accepts columns or arrays."""
    return slope, slope * bound, curvature, curvature * bound, curvature * bound * bound


def _newton_step(scale: np.ndarray, shift: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the updated scale and shift, and twice the predicted log-likelihood gain.

    ``sums`` holds the weighted sums of `_censored_derivative_terms`.
    """
    slope, slope_bound, curvature, mixed_partial, curvature_bound_squared = sums
    scale_grad = 1 / scale - scale + slope_bound
    shift_grad = -shift - slope
    scale_curvature = scale**-2 + 1 + curvature_bound_squared
    shift_curvature = 1 + curvature
    determinant = scale_curvature * shift_curvature - mixed_partial**2
    scale_step = (
        shift_curvature * scale_grad + mixed_partial * shift_grad
    ) / determinant
    shift_step = (
        scale_curvature * shift_grad + mixed_partial * scale_grad
    ) / determinant
    # Damp the step to keep the scale positive.
    step_size = 1 / np.maximum(1, -scale_step / (0.9 * scale))
    gain = np.abs(scale_grad * scale_step + shift_grad * shift_step)
    return np.stack(
        (scale + step_size * scale_step, shift + step_size * shift_step, gain)
    )


def _log_cdf_derivatives(z: np.ndarray) -> tuple:
    """Return the first derivative and the negated second derivative of the standard normal log-CDF."""
    pdf = np.exp(-(z**2) / 2) / math.sqrt(2 * math.pi)
    clipped_z = np.clip(z, -_TAIL_START, _TAIL_START)
    tail_z = np.maximum(np.abs(z), _TAIL_START)
    series, fraction = 0.0, 0.0
    for k in range(_EXPANSION_TERMS, 0, -1):
        series = 1 + series * clipped_z**2 / (2 * k + 1)
        fraction = k / (tail_z + fraction)
    # The tail probability beyond ``tail_z`` is ``pdf / (tail_z + fraction)``. In the far left tail both the PDF and
    # the CDF underflow, but their ratio doesn't.
    cdf = np.where(
        tail_z > _TAIL_START,
        1 - pdf / (tail_z + fraction),
        0.5 + pdf * clipped_z * series,
    )
    in_left_tail = z < -_TAIL_START
    slope = np.where(in_left_tail, tail_z + fraction, pdf / cdf)
    return slope, slope * np.where(in_left_tail, fraction, slope + z)


def _fit_bucketed_prices(bands: pa.Array) -> pa.Array:
    """Run Newton's method on a batch of markets, removing each from the active set once it converges."""
    n_markets = len(bands)
    market_idx = np.repeat(np.arange(n_markets), bands.value_lengths().to_numpy())
    bound, weight = (field.to_numpy() for field in bands.flatten().flatten())
    fits, is_active = np.repeat([[1.0], [0.0], [0.0]], n_markets, axis=1), np.ones(
        n_markets, bool
    )
    scale, shift, gain = fits
    for _ in range(_MAX_WARM_START_STEPS):
        if not len(market_idx):
            break
        terms = _censored_derivative_terms(
            bound, *_log_cdf_derivatives(scale[market_idx] * bound - shift[market_idx])
        )
        sums = np.stack(
            [
                np.bincount(market_idx, weight * term, n_markets)[is_active]
                for term in terms
            ]
        )
        fits[:, is_active] = _newton_step(scale[is_active], shift[is_active], sums)
        is_active = gain >= _TOLERANCE
        market_idx, bound, weight = (
            values[is_active[market_idx]] for values in (market_idx, bound, weight)
        )
    return _to_fit_structs(fits)


def _log_cdf_derivatives_arrow(z: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        _log_cdf_derivatives(z.to_numpy()), ["slope", "bend"]
    )


def _newton_step_arrow(scale: pa.Array, shift: pa.Array, sums: pa.Array) -> pa.Array:
    sums_by_term = sums.flatten().to_numpy().reshape(len(sums), -1).T
    return _to_fit_structs(
        _newton_step(scale.to_numpy(), shift.to_numpy(), sums_by_term)
    )


def _to_fit_structs(fits: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fits), ["scale", "shift", "gain"])
