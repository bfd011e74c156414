"""Tests for model accuracy on holdout data and for holdout leakage into training."""

import math

import numpy as np
import pytest

from floorwright.expected_sql import expected_sql
from floorwright.models.fill_probability import fill_probability_model
from floorwright.models.floor_policy import floor_policy_learning
from floorwright.models.percentile_forecast import (
    median_price_forecast,
    price_percentile_model,
)
from floorwright.models.price_levels import DEFAULT_HOLDOUT_START
from floorwright.models.price_tiers import price_tier_clusters
from floorwright.schemas import MARKET_KEY, PERCENTILE_LEVELS, PRICE_COLUMNS
from floorwright.sinks.tables import Table
from tests import plain
from tests.compare import collect_sorted_rows, run_sql
from tests.tables import (
    make_ad_request,
    read_table,
    record,
    make_snapshot,
    tenant,
    unit,
    write_tables,
)

QUANTILE_LEVELS = np.array(PERCENTILE_LEVELS) / 100


def is_later(row):
    return row["requested_at"] >= DEFAULT_HOLDOUT_START


def log_loss(paid, probability):
    return -np.log(np.where(paid, probability, 1 - probability)).mean()


def pinball_loss(revenues, deciles):
    log_residuals = np.log(np.array(revenues)[:, None] / deciles)
    return np.maximum(
        QUANTILE_LEVELS * log_residuals, (QUANTILE_LEVELS - 1) * log_residuals
    ).mean()


def test_fill_model_beats_global_fill_rate_baseline(spark, sample_dir):
    requests = plain.requests(sample_dir)
    predictions = plain.collect_by_key(
        fill_probability_model(spark, sample_dir), ["request_id", "paid"]
    )
    assert predictions.keys() == {
        (row["request_id"], row["paid"]) for row in requests if is_later(row)
    }
    paid, probabilities = (
        np.array([row[column] for row in predictions.values()])
        for column in ["paid", "paid_probability"]
    )
    assert 0 < probabilities.min() and probabilities.max() < 1
    fill_rate = np.mean([row["paid"] for row in requests if not is_later(row)])
    assert log_loss(paid, probabilities) <= 0.9 * log_loss(paid, fill_rate)


def test_percentile_model_beats_global_deciles_baseline(spark, sample_dir):
    sales = plain.filter_known_countries(sample_dir, plain.sales(sample_dir))
    holdout_rows = [*filter(is_later, sales)]
    train_rows = [row for row in sales if not is_later(row)]
    predictions = plain.collect_by_key(price_percentile_model(spark, sample_dir))
    train_by_market = plain.group_rows(train_rows)
    expected_counts = {
        market: (len(train_by_market[market]), len(rows))
        for market, rows in plain.group_rows(holdout_rows).items()
    }
    assert {
        market: (row["train_samples"], row["test_samples"])
        for market, row in predictions.items()
    } == expected_counts
    predicted_deciles = np.array(
        [
            plain.get_row_key(predictions[plain.get_row_key(row)], PRICE_COLUMNS)
            for row in holdout_rows
        ]
    )
    assert (predicted_deciles > 0).all() and (np.diff(predicted_deciles) >= 0).all()
    revenues = [row["revenue"] for row in holdout_rows]
    baseline_deciles = np.quantile(
        [row["revenue"] for row in train_rows], QUANTILE_LEVELS
    )
    assert pinball_loss(revenues, predicted_deciles) <= 0.65 * pinball_loss(
        revenues, baseline_deciles
    )


@pytest.mark.parametrize(
    ("model", "key", "predictions", "change"),
    [
        (
            fill_probability_model,
            ["request_id"],
            ["paid_probability"],
            lambda revenue: None if revenue else 0.1,
        ),
        (
            price_percentile_model,
            MARKET_KEY,
            PRICE_COLUMNS,
            lambda revenue: revenue and revenue * 7,
        ),
    ],
    ids=["fill", "percentiles"],
)
def test_holdout_revenue_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, key, predictions, change
):
    requests = read_table(awkward_dir, "ad_requests")
    perturbed_requests = [
        (
            row | {"revenue": change(row["revenue"]), "ad_network": "n9"}
            if is_later(row)
            else row
        )
        for row in requests
    ]
    perturbed_dir = write_tables(
        tmp_path,
        ad_requests=perturbed_requests,
        country_codes=read_table(awkward_dir, "country_codes"),
    )
    before, after = (
        plain.collect_by_key(model(spark, data_dir), key)
        for data_dir in [awkward_dir, perturbed_dir]
    )
    assert before and before.keys() == after.keys()
    for row_key, row in before.items():
        assert plain.get_row_key(after[row_key], predictions) == pytest.approx(
            plain.get_row_key(row, predictions), rel=1e-9
        )


def test_median_forecast_beats_previous_snapshot_baseline(spark, sample_dir):
    forecast_pdf = median_price_forecast(spark, sample_dir).toPandas()
    errors = (
        np.log(
            forecast_pdf[["forecast_cpm", "previous_cpm"]].div(
                forecast_pdf.actual_cpm, axis=0
            )
        )
        .abs()
        .mean()
    )
    assert len(forecast_pdf) >= 1000
    assert errors.forecast_cpm <= 0.95 * errors.previous_cpm


def test_median_forecast_ignores_holdout_snapshot_and_is_robust_to_outliers(
    spark, tmp_path
):
    objects = [make_snapshot(9, "[{", app_id=1)]
    for app_id, holdout_median in [(1, 0.005), (2, 0.5)]:
        for hour, median in enumerate([0.004, 4.0, 0.004, 0.003, holdout_median]):
            records = [record("de", *[price] * 9) for price in [0, median * 2, median]]
            objects.append(
                make_snapshot(
                    hour,
                    records + [record("fr", *[0.1] * 9)] * (hour > 2),
                    app_id=app_id,
                )
            )
    data_dir = write_tables(
        tmp_path,
        tenants=[tenant(app_id, app_id=app_id) for app_id in [1, 2]],
        store_objects=objects,
    )
    first, second = collect_sorted_rows(median_price_forecast(spark, data_dir))
    assert [first[:-1], second[:-1]] == [
        (1, "de", 4, 5.0, 3.0),
        (2, "de", 4, 500.0, 3.0),
    ]
    assert first[-1] == pytest.approx(second[-1]) and 3 < first[-1] < 5


def test_price_tiers_are_compact_and_ordered_by_median(spark, sample_dir, tmp_path):
    records = [
        row
        for row in plain.get_latest_tenant_records(sample_dir)
        if all((cpm or 0) > 0 for cpm in row["cpms"])
    ]
    assignments = plain.collect_by_key(
        price_tier_clusters(spark, sample_dir, str(tmp_path)), ["tenant_id", "row_pos"]
    )
    assert len(assignments) == len(records)
    points = np.log([row["cpms"] for row in records])
    tiers = np.array(
        [assignments[row["tenant_id"], row["row_pos"]]["tier"] for row in records]
    )
    centroids = np.array([points[tiers == tier].mean(axis=0) for tier in range(8)])
    medians = np.exp(centroids[:, PRICE_COLUMNS.index("p50")])
    assert (np.diff(medians) > 0).all()
    assert all(
        math.isclose(row["tier_p50_cpm"], medians[row["tier"]])
        for row in assignments.values()
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == tiers
    ).mean() >= 0.95
    assert ((points - centroids[tiers]) ** 2).sum() <= 0.1 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved_centroids = collect_sorted_rows(
        Table(spark, str(tmp_path / "tier_centres")).read(), "tier", *PRICE_COLUMNS
    )
    assert np.allclose(np.array(saved_centroids)[:, 1:], np.exp(centroids))


@pytest.mark.parametrize("distinct", [3, 8])
def test_few_distinct_profiles_are_assigned_separate_tiers(spark, tmp_path, distinct):
    records = [record("de", *[0.001] * 9)] * 200 + [
        record("de", *[0.002 * n] * 9) for n in range(1, distinct)
    ]
    data_dir = write_tables(
        tmp_path,
        tenants=[tenant()],
        store_objects=[make_snapshot(0, [*records, record("de", 1, -1)])],
    )
    tiers = [
        tier
        for _, tier in collect_sorted_rows(
            price_tier_clusters(spark, data_dir), "row_pos", "tier"
        )
    ]
    assert tiers == [0] * 200 + list(range(1, distinct))


def test_policy_recommends_only_units_eligible_for_tenant(strained, awkward_dir):
    key_columns = ["tenant_id", "unit_idx", "ad_unit_id"]
    eligible = plain.group_rows(
        run_sql(awkward_dir, expected_sql("eligible_units")).to_pylist(), key_columns
    )
    recommendations = plain.collect_by_key(
        floor_policy_learning(strained, awkward_dir), ["tenant_id", "user_id"]
    )
    assert (
        recommendations
        and plain.group_rows(recommendations.values(), key_columns).keys()
        <= eligible.keys()
    )


def test_policy_recommends_high_floor_for_high_value_users(spark, tmp_path):
    def make_user_request(request_id):
        user_id = request_id % 40
        unit_id = ["u2", "u3"][request_id // 40 % 2]
        revenue = {"u2": [0.001, 0.004], "u3": [None, 0.01]}[unit_id][user_id % 2]
        return make_ad_request(
            request_id, request_id / 10, revenue, user_id=user_id, ad_unit_id=unit_id
        )

    units = [unit(2, "pilot_2"), unit(3, "pilot_3")]
    data_dir = write_tables(
        tmp_path / "in",
        tenants=[tenant()],
        ad_units=units,
        ad_requests=[*map(make_user_request, range(2000))],
    )
    recommendations = collect_sorted_rows(
        floor_policy_learning(spark, data_dir, str(tmp_path)), "user_id", "unit_idx"
    )
    assert recommendations == [(user_id, user_id % 2) for user_id in range(40)]
    evaluation = Table(spark, str(tmp_path / "evaluation")).read().first()
    assert evaluation.policy_reward > 1.3 * evaluation.logged_reward
