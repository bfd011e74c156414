"""Tests that sketch-based jobs stay within their error bounds, including on samples larger than the sketch."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from floorwright.expected_sql import expected_sql
from floorwright.plans.percentiles import approx_trailing_percentiles
from floorwright.reports.traffic import approx_users_per_step
from floorwright.schemas import DECILES, MARKET_KEY, PRICE_COLUMNS
from floorwright.streaming.request_metrics import stream_running_percentiles
from tests import plain
from tests.compare import run_sql
from tests.tables import make_ad_request, tenant, unit, write_tables


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    rng = Random(0)

    def make_paid_request(request_id):
        fields = {
            "ad_unit_id": f"u{rng.randint(2, 4)}",
            "user_id": rng.randrange(50_000),
        }
        return make_ad_request(
            request_id,
            request_id / 300,
            rng.lognormvariate(-6 + request_id / 30_000, 1),
            **fields,
        )

    units = [unit(number, f"pilot_{number}") for number in range(2, 7)]
    tables = {
        "tenants": [tenant()],
        "ad_units": units,
        "ad_requests": [*map(make_paid_request, range(60_000))],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), **tables)


@pytest.fixture(params=["awkward", "busy"])
def situation(request, spark, situations, busy_dir):
    return situations.get(request.param, (spark, busy_dir))


def assert_close_deciles(row, sales):
    revenues = sorted(sale["revenue"] for sale in sales)
    assert row["samples"] == len(revenues)
    tolerance = 0.02 * len(revenues) + 1
    for column, percent in DECILES.items():
        rank = len(revenues) * percent / 100
        assert (
            bisect_left(revenues, row[column]) - tolerance
            <= rank
            <= bisect_right(revenues, row[column]) + tolerance
        )
    quantiles = [revenues[0], *plain.get_row_key(row, PRICE_COLUMNS), revenues[-1]]
    assert quantiles == sorted(quantiles)


def test_trailing_percentile_rank_error_is_within_two_percent(situation):
    sales = [
        sale | {"end_day": sale["requested_at"].date()}
        for sale in plain.sales(situation[1])
    ]
    actual = plain.collect_by_key(
        approx_trailing_percentiles(*situation), [*MARKET_KEY, "end_day"]
    )
    assert actual.keys() == plain.group_rows(sales, [*MARKET_KEY, "end_day"]).keys()
    sales_by_market = plain.group_rows(sales)
    for row in actual.values():
        market_sales = sales_by_market[plain.get_row_key(row)]
        assert_close_deciles(
            row,
            [
                sale
                for sale in market_sales
                if 0 <= (row["end_day"] - sale["end_day"]).days < 7
            ],
        )


def test_running_percentile_rank_error_is_within_two_percent(situation):
    sales_by_market = plain.group_rows(plain.sales(situation[1]))
    actual = plain.collect_by_key(stream_running_percentiles(*situation))
    assert actual.keys() == sales_by_market.keys()
    for market, row in actual.items():
        assert_close_deciles(row, sales_by_market[market])


def test_distinct_user_counts_are_within_five_percent(situation):
    _, data_dir = situation
    requests_by_unit = plain.group_rows(
        (row for row in plain.requests(data_dir) if row["user_id"] is not None),
        ["ad_unit_id"],
    )
    steps = run_sql(data_dir, expected_sql("eligible_units")).to_pylist()
    actual = plain.collect_by_key(
        approx_users_per_step(*situation), ["tenant_id", "unit_idx"]
    )
    assert len(actual) == len(steps)
    for tenant_steps in plain.group_rows(steps, ["tenant_id"]).values():
        paid_user_ids = set()
        for step in sorted(tenant_steps, key=lambda step: -step["unit_idx"]):
            unit_requests, row = (
                requests_by_unit[(step["ad_unit_id"],)],
                actual[step["tenant_id"], step["unit_idx"]],
            )
            paid_user_ids |= {
                request["user_id"] for request in unit_requests if request["paid"]
            }
            for column, user_ids in [
                ("users_seen", {request["user_id"] for request in unit_requests}),
                ("users_paid_from_here", paid_user_ids),
            ]:
                assert abs(row[column] - len(user_ids)) <= max(2, 0.05 * len(user_ids))
                assert bool(row[column]) == bool(user_ids)
