"""Tests for model fits with a unique optimum, checked against brute force or optimality conditions."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from floorwright.models.best_ladder import revenue_best_ladder
from floorwright.models.censored_prices import censored_price_fit
from floorwright.models.fill_curve import fill_curve_fit
from floorwright.models.tenant_country_levels import price_level_fit
from floorwright.schemas import MARKET_KEY, PERCENTILE_LEVELS
from tests import plain
from tests.tables import make_ad_request, write_tables

GERMANY = [{"country": "de", "sales_region": "EUROPE"}]


def group_requests_by_market(data_dir):
    return plain.group_rows(
        plain.filter_known_countries(data_dir, plain.requests(data_dir))
    )


def get_paid_cpm_cents(requests):
    return sorted(
        min(50_000, math.floor(row["revenue"] * 100_000))
        for row in requests
        if row["paid"]
    )


def earnings(floors, prices):
    return sum(
        max((floor for floor in floors if floor <= price), default=0)
        for price in prices
    )


def brute_force_max_revenue(prices):
    """Return the maximum revenue by evaluating every candidate next floor for each floor."""
    floors, count_below = np.unique(prices, return_index=True)
    interval_revenue = np.triu(floors[:, None] * (count_below - count_below[:, None]))
    best_revenue = floors * (len(prices) - count_below)
    for _ in range(8):
        best_revenue = np.triu(interval_revenue + best_revenue).max(axis=1)
    return best_revenue.max()


def test_optimal_ladders_match_quadratic_search(situation):
    prices_by_market = {
        market: prices
        for market, rows in group_requests_by_market(situation[1]).items()
        if (prices := get_paid_cpm_cents(rows))
    }
    actual = plain.collect_by_key(revenue_best_ladder(*situation))
    assert actual.keys() == prices_by_market.keys()
    for market, prices in prices_by_market.items():
        row = actual[market]
        floors = actual[market]["floor_cents"]
        assert 1 <= len(floors) <= 9 and floors == sorted(set(floors) & set(prices))
        assert (
            row["best_cents"]
            == earnings(floors, prices)
            == brute_force_max_revenue(prices)
        )
        deciles = [
            prices[math.ceil(len(prices) * percent / 100) - 1]
            for percent in PERCENTILE_LEVELS
        ]
        assert (row["samples"], row["decile_cents"]) == (
            len(prices),
            earnings(deciles, prices),
        )


def test_optimal_ladders_match_exhaustive_search(spark, tmp_path):
    rng = Random(0)
    revenues = [1e-9, 7.0, *(rng.uniform(0, 0.001) for _ in range(10))]
    requests = [
        make_ad_request(request_id, 0, rng.choice(revenues), app_id=request_id % 8)
        for request_id in range(320)
    ]
    data_dir = write_tables(tmp_path, ad_requests=requests, country_codes=GERMANY)
    actual = plain.collect_by_key(revenue_best_ladder(spark, data_dir))
    for market, rows in group_requests_by_market(data_dir).items():
        prices = get_paid_cpm_cents(rows)
        assert actual[market]["best_cents"] == max(
            earnings(floors, prices) for floors in combinations(set(prices), 9)
        )


def test_fill_curves_match_isotonic_min_max_formula(situation):
    actual = plain.collect_by_key(
        fill_curve_fit(*situation), [*MARKET_KEY, "floor_cpm"]
    )
    num_checked = 0
    for market, rows in group_requests_by_market(situation[1]).items():
        outcome_counts = Counter(
            (
                row["floor_cpm"] if plain.is_positive_finite(row["floor_cpm"]) else 0,
                row["paid"],
            )
            for row in rows
        )
        floors = sorted({floor for floor, _ in outcome_counts})
        cum_paid = np.cumsum([0, *(outcome_counts[floor, True] for floor in floors)])
        cum_requests = cum_paid + np.cumsum(
            [0, *(outcome_counts[floor, False] for floor in floors)]
        )
        for i, floor in enumerate(floors, 1):
            fill_rates = (cum_paid[i:] - cum_paid[:i, None]) / (
                cum_requests[i:] - cum_requests[:i, None]
            )
            row = actual[*market, floor]
            assert (row["requests"], row["paid"]) == (
                cum_requests[i] - cum_requests[i - 1],
                outcome_counts[floor, True],
            )
            assert row["fitted_fill"] == pytest.approx(fill_rates.max(axis=1).min())
        num_checked += len(floors)
    assert num_checked == len(actual) > 0


def log_likelihood(mu, sigma, log_bids, log_bounds):
    observed_term = sum(
        -math.log(sigma) - ((log_bid - mu) / sigma) ** 2 / 2 for log_bid in log_bids
    )
    return observed_term + sum(
        math.log(math.erfc((mu - log_bound) / sigma / math.sqrt(2)))
        for log_bound in log_bounds
    )


def test_censored_fit_is_local_likelihood_maximum(situation):
    actual = plain.collect_by_key(censored_price_fit(*situation))
    num_checked = 0
    for market, rows in group_requests_by_market(situation[1]).items():
        log_bids = [math.log(row["revenue"] * 1000) for row in rows if row["paid"]]
        log_bounds = [
            math.log(row["floor_cpm"])
            for row in rows
            if not row["paid"] and plain.is_positive_finite(row["floor_cpm"])
        ]
        if len(set(log_bids)) >= 10:
            row = actual[market]
            assert (row["observed"], row["censored"]) == (
                len(log_bids),
                len(log_bounds),
            )
            params = np.array([math.log(row["median_cpm"]), row["sigma"]])
            for delta in 1e-5 * np.array([(1, 0), (-1, 0), (0, 1), (0, -1)]):
                assert log_likelihood(
                    *(params + delta), log_bids, log_bounds
                ) < log_likelihood(*params, log_bids, log_bounds)
            num_checked += 1
    assert num_checked == len(actual) > 0


def test_censored_fit_recovers_bid_distribution_under_heavy_censoring(spark, tmp_path):
    bids = np.random.default_rng(0).lognormal(math.log(4), 0.7, 20_000)
    requests = [
        make_ad_request(i, 0, bid / 1000 if bid >= 6 else None, floor_cpm=6.0)
        for i, bid in enumerate(bids)
    ]
    fit = censored_price_fit(
        spark, write_tables(tmp_path, ad_requests=requests, country_codes=GERMANY)
    ).first()
    assert (fit.median_cpm, fit.sigma) == pytest.approx((4, 0.7), rel=0.03)


def test_price_levels_match_dense_ridge_regression(situation):
    _, data_dir = situation
    known_country_records = plain.filter_known_countries(
        data_dir, plain.get_latest_tenant_records(data_dir)
    )
    records = [row for row in known_country_records if (row["p50"] or 0) > 0]
    pairs = [plain.get_row_key(row, ["tenant_id", "country"]) for row in records]
    tenants, countries = (sorted(set(column)) for column in zip(*pairs))
    design = np.array(
        [[level in pair for level in tenants + countries] for pair in pairs], float
    )
    log_cpms = np.log([row["p50"] * 1000 for row in records])
    coefficients = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (log_cpms - log_cpms.mean()),
    )
    effects = dict(zip(tenants + countries, coefficients))
    counts = Counter(pairs)

    actual = plain.collect_by_key(price_level_fit(*situation), ["tenant_id", "country"])
    assert len(actual) == len(tenants) * len(countries)
    for pair, row in actual.items():
        assert row["observations"] == counts[pair]
        assert math.isclose(
            row["fitted_cpm"],
            math.exp(log_cpms.mean() + sum(map(effects.get, pair))),
            rel_tol=1e-9,
        )
