"""Data volume tests for the daily backfill."""

from floorwright.operators import listing
from tests.tables import at, frame, make_snapshot, tenant, unit


def test_partition_count_scales_with_input_size_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(listing, "estimated_bytes", lambda df: 2 << 30)
    files_df = listing.repartition_by_file(
        frame(spark, "store_objects", [make_snapshot(0, [])])
    )
    assert files_df.rdd.getNumPartitions() == 512
