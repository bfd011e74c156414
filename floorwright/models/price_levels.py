"""Market price levels, estimated with partial pooling so that sparse markets share information with related ones.

A sale's log revenue is modelled as an overall mean plus one effect for each of ad type, app, country, feed and market.
Each effect is the mean residual after the preceding effects, shrunk towards 0 for small samples; unseen keys have an
effect of 0. Effects are stored as tables, so their cardinality is not limited.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.times import moment
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.schemas import FEED, MARKET_KEY
from floorwright.sinks.tables import Table
from floorwright.workspace import materialize

DEFAULT_HOLDOUT_START = datetime(2025, 5, 26)


class _Factor(NamedTuple):
    name: str
    keys: list[str]
    prior_sales: float


# ``prior_sales`` is the number of sales at which an effect is shrunk by half.
_FACTORS = [
    _Factor("ad_type_effect", ["ad_type"], 5),
    _Factor("app_effect", ["customer_id", "app_id"], 1),
    _Factor("country_effect", ["country"], 2),
    _Factor("feed_effect", FEED, 3),
    _Factor("market_effect", MARKET_KEY, 12),
]


def is_held_out(hold_out_from: datetime) -> Column:
    """Return whether the request falls in the holdout period, which is excluded from training."""
    return F.col("requested_at") >= moment(hold_out_from)


class PriceLevels:
    """Price level model persisted in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._overall = Table(spark, f"{folder}/overall")
        self._effects = [
            (factor, Table(spark, f"{folder}/{factor.name}")) for factor in _FACTORS
        ]

    def fit(self, sales: DataFrame) -> "PriceLevels":
        """Fit the model on paid requests and save it. Only each market's sale count and log revenue sum are needed."""
        totals = sales.groupBy(MARKET_KEY).agg(
            F.count("*").alias("sales"), F.sum(F.ln("revenue")).alias("log_total")
        )
        markets = materialize(totals)
        sale_count = F.col("sales")
        residual = F.col("log_total")
        self._overall.replace(
            markets.agg(F.zeroifnull(F.sum(residual) / F.sum(sale_count)).alias("mean"))
        )
        residual -= sale_count * self._mean()
        with_effects = markets
        for factor, table in self._effects:
            effect = F.sum(residual) / (F.sum(sale_count) + factor.prior_sales)
            table.replace(
                with_effects.groupBy(factor.keys).agg(effect.alias(factor.name))
            )
            with_effects = _with_effect(
                with_effects, table, HotKeys.of(markets, factor.keys)
            )
            residual -= sale_count * F.col(factor.name)
        return self

    def add_levels(self, markets: DataFrame) -> DataFrame:
        """Add ``level``, each market's expected log revenue, and ``newcomer_level``, the estimate for an unseen app."""
        with_effects = markets = materialize(markets)
        for factor, table in self._effects:
            with_effects = _with_effect(
                with_effects, table, HotKeys.of(markets, factor.keys)
            )
        mean = self._mean()

        def predict_level(factors: list[_Factor]) -> Column:
            return sum((F.zeroifnull(factor.name) for factor in factors), F.lit(mean))

        cold_start_factors = [
            factor for factor in _FACTORS if "app_id" not in factor.keys
        ]
        return with_effects.select(
            *markets.columns,
            predict_level(_FACTORS).alias("level"),
            predict_level(cold_start_factors).alias("newcomer_level"),
        )

    def beside(self, requests: DataFrame) -> DataFrame:
        """Join each request to its market's levels. ``requests`` should already be materialized."""
        levels = self.add_levels(requests.select(MARKET_KEY).distinct())
        return salted_join(requests, levels, MARKET_KEY, spread_by="request_id")

    def _mean(self) -> float:
        return self._overall.read().first()["mean"]


def _with_effect(markets: DataFrame, effects: Table, hot_keys: HotKeys) -> DataFrame:
    return salted_join(
        markets,
        effects.read(),
        hot_keys.columns,
        "left",
        spread_by=F.struct(*MARKET_KEY),
        hot=hot_keys,
    )
