"""Tests that skew handling redistributes hot keys across partitions without changing results."""

import math
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from floorwright.operators.as_of import join_as_of, with_valid_to
from floorwright.operators.components import connected_components
from floorwright.operators.quantiles import exact_quantiles
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import (
    SlicedWindow,
    group_total,
    max_preceding,
    min_following,
    count_preceding,
    sum_following,
    sum_preceding,
)
from floorwright.schemas import DECILES
from tests.compare import collect_sorted_rows

KEYS = ["hot"] * 200 + [None] * 40 + ["a"] * 5 + ["b"]
ROWS = [(key, number, Random(number).randrange(20)) for number, key in enumerate(KEYS)]
GROUPS = {key: list(rows) for key, rows in groupby(ROWS, lambda row: row[0])}


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def skewed_df(session):
    return session.createDataFrame(ROWS, "key string, number bigint, value bigint")


def test_only_keys_above_threshold_are_hot(spark, strained):
    assert HotKeys.of(skewed_df(spark), ["key"]).found is None
    hot_keys = HotKeys.of(skewed_df(strained), ["key"])
    assert collect_sorted_rows(
        hot_keys.match(skewed_df(strained), "semi").select("key").distinct()
    ) == [(None,), ("hot",)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    left_df = skewed_df(strained)
    right_df = strained.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("c", 5)], "key string, label int"
    )
    assert collect_sorted_rows(
        salted_join(left_df, right_df, ["key"], how, spread_by="number")
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(strained):
    session = strained.newSession()
    for conf_key in [
        "spark.floorwright.hotKeyRows",
        "spark.sql.autoBroadcastJoinThreshold",
    ]:
        session.conf.set(conf_key, strained.conf.get(conf_key))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(
        skewed_df(session),
        session.createDataFrame([("hot",)], ["key"]),
        ["key"],
        spread_by="number",
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 60
    )


def test_running_aggregates_match_python_reference(session):
    number, value = F.col("number"), F.col("value")
    actual_df = SlicedWindow(["key"], ["number"]).add(
        skewed_df(session),
        position=count_preceding(),
        before=sum_preceding(value),
        after=sum_following(value),
        total=group_total(value),
        previous=max_preceding(number),
        following=min_following(number),
    )
    expected = []
    for rows in GROUPS.values():
        numbers = [None, *(row[1] for row in rows), None]
        values = [row[2] for row in rows]
        for i, row in enumerate(rows):
            sums = sum(values[:i]), sum(values[i + 1 :]), sum(values)
            expected.append((*row[1:], i, *sums, numbers[i], numbers[i + 2]))
    assert collect_sorted_rows(actual_df.drop("key")) == expected


def test_exact_quantiles_match_nearest_rank_reference(session):
    expected = {}
    for key, rows in GROUPS.items():
        values = sorted(row[2] for row in rows)
        expected[key] = (
            len(values),
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in DECILES.values()
            ),
        )
    rows = skewed_df(session)
    unweighted_df = exact_quantiles(
        rows, ["key"], "value", DECILES, tell_apart_by=["number"]
    )
    weighted_df = exact_quantiles(
        rows.groupBy("key", "value").count(), ["key"], "value", DECILES, weight="count"
    )
    for actual_df in (unweighted_df, weighted_df):
        assert {row[0]: row[1:] for row in collect_sorted_rows(actual_df)} == expected


def test_as_of_join_matches_version_valid_at_request_time(session):
    versions = [
        ("a", None, 0, "initial"),
        ("a", 10, 1, "overtaken"),
        ("a", 10, 2, "second"),
        ("b", 15, 3, "late"),
    ]
    intervals_df = with_valid_to(
        session.createDataFrame(versions, ["key", "valid_from", "tie", "label"]),
        ["key"],
        "tie",
    )
    requests_df = session.createDataFrame(
        [(key, time, time) for key in "abc" for time in range(30)],
        ["key", "request_id", "requested_at"],
    )
    expected_labels = (
        ["initial"] * 10 + ["second"] * 20 + [None] * 15 + ["late"] * 15 + [None] * 30
    )
    actual = collect_sorted_rows(
        join_as_of(requests_df, intervals_df, ["key"]), "key", "requested_at", "label"
    )
    assert [label for _, _, label in actual] == expected_labels


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (200, leaf) for leaf in range(100, 150)
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, ["high", "low"])).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
