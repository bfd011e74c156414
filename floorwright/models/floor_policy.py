"""Offline contextual bandit that learns which ladder step to request for each user.

An *arm* is one of the tenant's ad units, with its own floors or with those of its running experiment. The context is
the user's *segment*: whether their ads sell well below, near or well above their market's price level. The reward is
revenue normalized by that price level, so that high-priced countries don't dominate.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.prices import clamp
from floorwright.models.price_levels import (
    DEFAULT_HOLDOUT_START,
    PriceLevels,
    is_held_out,
)
from floorwright.operators.requests import deduplicate_requests, is_paid, market_country
from floorwright.operators.rows import deduplicate_by_key
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.units import get_managed_units
from floorwright.schemas import APP_KEY, FEED
from floorwright.sinks.tables import store
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize, new_shared_path

SEGMENTS = ["LOW", "TYPICAL", "HIGH"]

_USER_KEYS = [*APP_KEY, "user_id"]
_ARM_KEYS = [*FEED, "ad_unit_id", "use_experiment"]

# Cap a sale at e^3 (about 20) times the market's price level: the log contains prices that are 1000 times too high.
_MAX_PREMIUM = 3.0
_SEGMENT_PREMIUM = 0.2
_USER_PRIOR_SALES = 3
_ARM_PRIOR_REQUESTS = 20


def floor_policy_learning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hold_out_from: datetime = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Learn the ladder step to request for each tenant and user, with its expected gain over the logging policy.

    Writes the ``policy`` per tenant and segment, and an ``evaluation`` on the later, held-out requests that compares
    the mean reward of all requests with that of requests matching the policy. Logged steps were not randomized, so the
    comparison is only indicative.
    """
    output = output or new_shared_path(spark, "floor-policy")
    inputs = InputTables(spark, data_dir)
    reward_log = materialize(
        _build_reward_log(
            inputs, PriceLevels(spark, f"{output}/price_levels"), hold_out_from
        )
    )
    premium = F.when(~F.col("held_out"), F.col("premium"))
    by_user = reward_log.dropna(subset="user_id").groupBy(_USER_KEYS)
    user_stats = materialize(
        by_user.agg(F.sum(premium).alias("total"), F.count(premium).alias("sales"))
    )
    # Exclude each training request's own sale so that its reward doesn't leak into its segment.
    leave_one_out_segment = _segment(
        F.col("total") - F.zeroifnull(premium),
        F.col("sales") - premium.isNotNull().cast("int"),
    )
    with_user_stats = salted_join(
        reward_log, user_stats, _USER_KEYS, "left", spread_by="request_id"
    )
    by_arm_segment = with_user_stats.groupBy(
        *_ARM_KEYS, leave_one_out_segment.alias("segment"), "held_out"
    )
    outcomes = materialize(
        by_arm_segment.agg(
            F.count("*").alias("requests"), F.sum("reward").alias("reward")
        )
    )

    steps = get_managed_units(inputs.tenants, inputs.units, *FEED)
    enabled_steps = steps.join(inputs.units.filter("disabled"), "unit_pos", "anti")
    policy = store(
        choose_arms(outcomes.filter(~F.col("held_out")), enabled_steps),
        f"{output}/policy",
    )
    store(evaluate_policy(policy, outcomes.filter("held_out")), f"{output}/evaluation")

    feed_users = (
        reward_log.select(*FEED, "user_id").distinct().join(user_stats, _USER_KEYS)
    )
    feed_users = feed_users.withColumn(
        "segment", _segment(F.col("total"), F.col("sales"))
    )
    recommendations = salted_join(
        feed_users,
        policy,
        [*FEED, "segment"],
        spread_by="user_id",
        hot=HotKeys.of(user_stats, APP_KEY),
    )
    return recommendations.select(
        "tenant_id",
        "user_id",
        "segment",
        "unit_idx",
        "ad_unit_id",
        "use_experiment",
        "expected_gain",
    )


def choose_arms(outcomes: DataFrame, steps: DataFrame) -> DataFrame:
    """Select the arm in ``steps`` with the highest uncertainty-penalized reward for each tenant and segment.

    Segment estimates are shrunk towards the arm's, and arm estimates towards the feed's, so that an arm isn't selected
    on a small sample.
    """
    feed_means = outcomes.groupBy(FEED).agg(
        (F.sum("reward") / F.sum("requests")).alias("feed_mean")
    )
    feed_mean = F.col("feed_mean")

    def smoothed_mean(reward: Column, requests: Column, prior: Column) -> Column:
        return (F.zeroifnull(reward) + _ARM_PRIOR_REQUESTS * prior) / (
            F.zeroifnull(requests) + _ARM_PRIOR_REQUESTS
        )

    def sum_outcomes(keys: list[str], prefix: str) -> DataFrame:
        return outcomes.groupBy(keys).agg(
            *(
                F.sum(metric).alias(f"{prefix}_{metric}")
                for metric in ["reward", "requests"]
            )
        )

    segment_mean = smoothed_mean(
        F.col("segment_reward"), F.col("segment_requests"), feed_mean
    )
    arm_factor = F.try_divide(
        smoothed_mean(F.col("arm_reward"), F.col("arm_requests"), feed_mean), feed_mean
    )
    estimate = smoothed_mean(
        F.col("reward"), F.col("requests"), segment_mean * arm_factor
    )
    uncertainty = 1 / F.sqrt(
        F.zeroifnull("requests") + F.least("arm_requests", F.lit(_ARM_PRIOR_REQUESTS))
    )
    gain = F.zeroifnull(F.try_divide(estimate, segment_mean) - 1)
    candidates = (
        sum_outcomes(_ARM_KEYS, "arm")
        .withColumn("segment", F.explode(F.lit(SEGMENTS)))
        .join(outcomes, [*_ARM_KEYS, "segment"], "left")
        .join(sum_outcomes([*FEED, "segment"], "segment"), [*FEED, "segment"], "left")
        .join(feed_means, FEED)
        .join(steps, [*FEED, "ad_unit_id"])
        .select(
            "tenant_id",
            "segment",
            "unit_idx",
            *_ARM_KEYS,
            gain.alias("expected_gain"),
            (uncertainty - gain).alias("regret"),
        )
    )
    return deduplicate_by_key(
        candidates, ["tenant_id", "segment"], ["regret", "unit_idx", "use_experiment"]
    ).drop("regret")


def evaluate_policy(policy: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each tenant's request count and mean reward, both overall and where the logged arm matches the policy."""
    logged_totals = outcomes.groupBy(*FEED, "segment").agg(
        F.sum("requests").alias("all"), F.sum("reward").alias("all_reward")
    )
    return (
        policy.join(logged_totals, [*FEED, "segment"])
        .join(outcomes, [*_ARM_KEYS, "segment"], "left")
        .groupBy("tenant_id")
        .agg(
            F.sum("all").alias("logged_requests"),
            (F.sum("all_reward") / F.sum("all")).alias("logged_reward"),
            F.zeroifnull(F.sum("requests")).alias("policy_requests"),
            (F.sum("reward") / F.sum("requests")).alias("policy_reward"),
        )
    )


def _build_reward_log(
    inputs: InputTables, price_levels: PriceLevels, hold_out_from: datetime
) -> DataFrame:
    """Return each request's arm, user and ``reward``. ``premium`` is the log reward of a paid request."""
    in_test = F.col("test_group").eqNullSafe("test").alias("in_test")
    columns = [*FEED, market_country(), "ad_unit_id", "user_id", "revenue", in_test]
    requests = materialize(
        deduplicate_requests(
            inputs.requests, *columns, is_held_out(hold_out_from).alias("held_out")
        )
    )
    with_levels = price_levels.fit(
        requests.filter(is_paid() & ~F.col("held_out"))
    ).beside(requests)
    experiment_status = inputs.experiments.select(
        "ad_unit_id", (~F.col("disabled").eqNullSafe(True)).alias("running")
    )
    hot_keys = HotKeys.of(requests, ["ad_unit_id"])
    premium = F.when(
        is_paid(), clamp(F.ln("revenue") - F.col("level"), -_MAX_PREMIUM, _MAX_PREMIUM)
    )
    return (
        salted_join(
            with_levels,
            experiment_status,
            ["ad_unit_id"],
            "left",
            spread_by="request_id",
            hot=hot_keys,
        )
        .withColumns(
            {
                "use_experiment": F.col("in_test") & F.col("running").eqNullSafe(True),
                "premium": premium,
            }
        )
        .select(
            "request_id",
            *_ARM_KEYS,
            "user_id",
            "held_out",
            "premium",
            F.zeroifnull(F.exp("premium")).alias("reward"),
        )
    )


def _segment(total_premium: Column, sale_count: Column) -> Column:
    low, typical, high = SEGMENTS
    premium = total_premium / (sale_count + _USER_PRIOR_SALES)
    return (
        F.when(premium < -_SEGMENT_PREMIUM, low)
        .when(premium > _SEGMENT_PREMIUM, high)
        .otherwise(typical)
    )
