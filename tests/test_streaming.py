"""Check that streaming results are unaffected by arrival order, redelivery and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from roadgauge.sources.tables import load
from roadgauge.streaming import (
    alerts,
)
from tests.faults import stopping_after, stopping_at
from tests.tables import at, write_landing_file


def test_outage_alerts_are_updated_after_each_batch(spark, tmp_path):
    def process_batch(**hours_by_site: list[int]) -> list[tuple]:
        events = [
            (0, site, at(h), 1.0, at(99))
            for site, hours in hours_by_site.items()
            for h in hours
        ]
        write_landing_file(tmp_path / "landing", "sensor_feed", events)
        job = alerts.OutageAlerts(spark, f"{tmp_path}/job")
        job.catch_up(f"{tmp_path}/landing")
        return sorted(job.result().collect())

    assert process_batch(A=[30, 40], B=[38]) == [("A", at(31), at(39), 9, False)]
    assert process_batch(A=[80]) == [
        ("A", at(31), at(39), 9, False),
        ("A", at(41), at(79), 39, False),
        ("B", at(39), at(80), 42, True),
    ]
    assert process_batch(A=[2, 33, 36, 39, 60], B=[78]) == [
        ("A", at(3), at(29), 27, False),
        ("A", at(41), at(59), 19, False),
        ("A", at(61), at(79), 19, False),
        ("B", at(39), at(77), 39, False),
    ]


@pytest.mark.parametrize("stopping", [stopping_at, stopping_after])
def test_failure_before_or_after_outage_write_does_not_duplicate_alerts(
    spark, tmp_path, stopping
):
    job = alerts.OutageAlerts(spark, f"{tmp_path}/job")
    write_landing_file(tmp_path, "sensor_feed", [(1, "A", at(5), 1.0, at(6))])
    job.catch_up(str(tmp_path))
    write_landing_file(tmp_path, "sensor_feed", [(2, "A", at(24), 1.0, at(25))])
    with stopping(job, "apply"):
        job.catch_up(str(tmp_path))
    job.catch_up(str(tmp_path))
    assert job.result().collect() == [("A", at(6), at(23), 18, False)]
