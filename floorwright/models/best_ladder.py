"""Find the nine price floors that would have maximized each market's revenue.

Each sale earns the highest floor at or below its price. Prices are capped integer CPM cents, so Spark aggregates each
market into a histogram of at most 50,001 bins, and dynamic programming over the bins finds the exact optimum.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.operators.requests import is_paid, get_known_country_requests
from floorwright.rules import IMPRESSIONS_PER_CPM, DEFAULT_RULES
from floorwright.schemas import MARKET_KEY, PERCENTILE_LEVELS
from floorwright.sources.inputs import InputTables

_CENTS_PER_DOLLAR = 100
_RESULT_SCHEMA = (
    "struct<best_cents bigint, floor_cents array<int>, decile_cents bigint>"
)


def revenue_best_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's optimal ladder of up to nine floors, its revenue, and the decile ladder's revenue."""
    inputs = InputTables(spark, data_dir)
    cents = F.least(
        F.col("revenue") * (IMPRESSIONS_PER_CPM * _CENTS_PER_DOLLAR),
        F.lit(DEFAULT_RULES.cap * _CENTS_PER_DOLLAR),
    )
    price = F.floor(cents).cast("int").alias("price")
    bins = get_known_country_requests(
        inputs.requests.filter(is_paid()), inputs.countries, price
    ).groupBy(*MARKET_KEY, "price")
    histogram = F.sort_array(F.collect_list(F.struct("price", "count")))
    ladders = F.arrow_udf(_solve_batch, _RESULT_SCHEMA)(histogram)
    results = (
        bins.count()
        .groupBy(MARKET_KEY)
        .agg(F.sum("count").alias("samples"), ladders.alias("ladders"))
    )
    return results.select(*MARKET_KEY, "samples", "ladders.*")


class Histograms:
    """Price histograms for a batch of markets, concatenated into flat arrays for vectorized NumPy operations.

    Each market ends with an empty sentinel bin, whose index means "no further floor".
    """

    def __init__(self, lengths: np.ndarray, prices: np.ndarray, counts: np.ndarray):
        end_offsets = np.cumsum(lengths)
        self.price = np.insert(prices.astype(np.int64), end_offsets, 0)
        counts = np.insert(counts, end_offsets, 0)
        self.sold_before = np.cumsum(counts) - counts
        self.end = end_offsets + np.arange(len(lengths))
        self.start = self.end - lengths

    def best_ladders(self, max_floors: int) -> np.ndarray:
        """Return the ascending bin indices of an optimal ladder for each market, padded with the sentinel bin."""
        revenue, next_bins = np.zeros_like(self.price), []
        for _ in range(max_floors):
            revenue, next_bin = self._add_lowest_floor(revenue)
            next_bins.append(next_bin)
        ladder = [_range_argmax(revenue, self.start)]
        for next_bin in reversed(next_bins[1:]):
            ladder.append(next_bin[ladder[-1]])
        return np.column_stack(ladder)

    def decile_ladders(self) -> np.ndarray:
        """Return the bin indices of each market's nine deciles."""
        rank_offset = self.sold_before[self.start, None]
        ranks = -(
            -(self.sold_before[self.end, None] - rank_offset)
            * np.array(PERCENTILE_LEVELS)
            // 100
        )
        return np.searchsorted(self.sold_before, rank_offset + ranks) - 1

    def earnings(self, ladders: np.ndarray) -> np.ndarray:
        """Return the total revenue of each market's ladder."""
        return self._between(ladders, np.column_stack([ladders[:, 1:], self.end])).sum(
            axis=1
        )

    def _between(self, floor_bin: np.ndarray, next_bin: np.ndarray) -> np.ndarray:
        return self.price[floor_bin] * (
            self.sold_before[next_bin] - self.sold_before[floor_bin]
        )

    def _add_lowest_floor(self, revenue_above: np.ndarray) -> tuple:
        """For each bin taken as the lowest floor, return the maximum ladder revenue and the bin of the next floor.

        Uses divide-and-conquer optimization. The optimal next bin is non-decreasing in the current bin, so solving a
        range's midpoint splits the candidates between its halves, giving O(n log n) instead of O(n^2). All ranges at
        the same recursion depth are solved together.
        """
        revenue = np.zeros_like(revenue_above)
        next_bin = np.arange(len(revenue_above))
        low = self.start
        high = self.end
        next_min = self.start
        next_max = self.end
        while len(low):
            mid = (low + high) // 2
            first_candidate = np.maximum(next_min, mid + 1)
            sizes = next_max - first_candidate + 1
            offsets = np.cumsum(sizes) - sizes
            candidates = np.arange(sizes.sum()) + np.repeat(
                first_candidate - offsets, sizes
            )
            totals = (
                self._between(np.repeat(mid, sizes), candidates)
                + revenue_above[candidates]
            )
            best_idx = _range_argmax(totals, offsets)
            revenue[mid], next_bin[mid] = totals[best_idx], candidates[best_idx]
            halves = np.hstack(
                [
                    [low, mid, next_min, next_bin[mid]],
                    [mid + 1, high, next_bin[mid], next_max],
                ]
            )
            low, high, next_min, next_max = halves[:, halves[0] < halves[1]]
        return revenue, next_bin


def _range_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each of the consecutive ranges that begin at ``starts``."""
    maxima = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    return np.minimum.reduceat(
        np.where(values == maxima, np.arange(len(values)), len(values)), starts
    )


def _solve_batch(bars: pa.Array) -> pa.Array:
    histograms = Histograms(
        bars.value_lengths().to_numpy(),
        *(field.to_numpy() for field in bars.flatten().flatten())
    )
    best_ladders = histograms.best_ladders(len(PERCENTILE_LEVELS))
    is_floor = best_ladders < histograms.end[:, None]
    offsets = np.concatenate([[0], np.cumsum(is_floor.sum(axis=1))])
    floors = pa.ListArray.from_arrays(
        offsets, histograms.price[best_ladders[is_floor]].astype(np.int32)
    )
    fields = [
        histograms.earnings(best_ladders),
        floors,
        histograms.earnings(histograms.decile_ladders()),
    ]
    return pa.StructArray.from_arrays(
        fields, ["best_cents", "floor_cents", "decile_cents"]
    )
