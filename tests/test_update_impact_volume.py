"""Tests for the update_impact stream's shuffle and write volume, and its exactly-once request counting."""

from floorwright.operators.rows import bloom_prefilter
from floorwright.operators.skew import HotKeys
from tests.compare import collect_sorted_rows
from tests.tables import make_ad_request, edit
from tests.test_skew import skewed_df
from tests.test_streams import StreamHarness
from tests.workload import rows_moved


def test_request_is_shuffled_and_written_once_raw_and_once_in_hourly_aggregate(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    harness = StreamHarness(session, tmp_path, "update_impact")
    requests = [
        make_ad_request(i, i / 100, 0.5, ad_unit_id=f"u{i % 500}") for i in range(2000)
    ]
    with rows_moved(session, tmp_path / "log") as row_counts:
        job = harness.deliver(
            ad_requests=requests, unit_updates=[edit(1, 3, bid_floors=[])]
        )
    assert collect_sorted_rows(job.result()) == [(1, "u1", 1, 1, 0.5, 3, 3, 1.5)]
    assert 0 < row_counts["shuffled"] < 2.1 * len(requests)
    assert 0 < row_counts["written"] < 2.1 * len(requests)


def test_backfill_for_new_update_counts_replayed_batch_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "update_impact")
    requests = [
        make_ad_request(i, hour, 0.5) for i, hour in enumerate([1, 1, 5.25, 5.25, 5.5])
    ]
    harness.deliver(ad_requests=requests)
    harness.crash()
    harness.deliver(
        ad_requests=[*requests, make_ad_request(8, 1, 0.5), make_ad_request(9, 1, 0.5)]
    )
    job = harness.deliver(unit_updates=[edit(1, 5.5, bid_floors=[])])
    assert collect_sorted_rows(job.result()) == [(1, "u1", 6, 6, 3.0, 1, 1, 0.5)]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    join_keys_df = spark.range(0, 200_000, 10)
    filtered_df = bloom_prefilter(spark.range(200_000), join_keys_df, ["id"])
    assert join_keys_df.subtract(filtered_df).isEmpty()
    assert 20_000 <= filtered_df.count() < 20_200


def test_bucketed_counting_finds_same_hot_keys(spark, strained):
    assert HotKeys.among_many(skewed_df(spark), ["key"]).found is None
    df = skewed_df(strained)
    assert collect_sorted_rows(
        HotKeys.among_many(df, ["key"]).found
    ) == collect_sorted_rows(HotKeys.of(df, ["key"]).found)
