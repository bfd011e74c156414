"""Tests for the shuffle volume of no-fill alerts and their consistency across hot and non-hot placements."""

import pytest

from tests.compare import collect_sorted_rows
from tests.tables import make_ad_request, at
from tests.test_streams import StreamHarness
from tests.workload import rows_moved


def test_batch_is_shuffled_once_for_segments_and_once_for_open_runs(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    harness = StreamHarness(session, tmp_path, "no_fill_alerts")
    requests = [
        make_ad_request(
            request_id, request_id / 200, None, ad_unit_id=f"u{request_id % 400}"
        )
        for request_id in range(2000)
    ]
    harness.deliver(ad_requests=requests[:1000])
    with rows_moved(session, tmp_path / "log") as row_counts:
        job = harness.deliver(ad_requests=requests[1000:])
    assert collect_sorted_rows(job.result(), "first_request_id", "run_length") == [
        (request_id, 5) for request_id in range(400)
    ]
    assert 0 < row_counts["shuffled"] < 2.1 * len(requests)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_duplicates_late_sales_and_replaced_segments_do_not_change_run(
    request, session, tmp_path
):
    harness = StreamHarness(
        request.getfixturevalue(session), tmp_path, "no_fill_alerts"
    )
    unfilled_requests = [
        make_ad_request(request_id, 5 * request_id, None) for request_id in range(12)
    ]
    harness.deliver(ad_requests=unfilled_requests)
    job = harness.deliver(
        ad_requests=[
            *unfilled_requests,
            *unfilled_requests,
            make_ad_request(20, 12, 0.002),
        ]
    )
    assert collect_sorted_rows(job.result(), "run_length", "recovered") == [(12, False)]
    job = harness.deliver(
        ad_requests=[
            make_ad_request(21, 60, None),
            make_ad_request(22, 61, 0.002),
            make_ad_request(23, 99, None),
        ]
    )
    assert collect_sorted_rows(
        job.result(), "started_at", "ended_at", "run_length", "recovered"
    ) == [(at(0), at(60), 13, True)]
    assert collect_sorted_rows(job.late.read(), "request_id") == [
        (request_id,) for request_id in [*range(7), 20]
    ]
