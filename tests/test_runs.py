"""Tests for detecting runs of consecutive equal volumes."""

import re

from roadgauge.operators.runs import find_constant_runs
from roadgauge.session import create_small_df
from tests.compare import get_executed_plan
from tests.tables import at


def test_partition_count_scales_with_input_without_changing_runs(spark, monkeypatch):
    monkeypatch.setattr("roadgauge.session.ROWS_PER_PARTITION", 1)
    volumes = [5, 5, 5, 1, 5, 2, 2, 5, 5, 5, 5]
    rows = [("A", at(hour), volume) for hour, volume in enumerate(volumes)]
    slots_df = create_small_df(
        spark, rows, "location_id string, reading_ts timestamp_ntz, volume int"
    )
    runs_df = find_constant_runs(slots_df, 3)
    assert sorted(runs_df.collect()) == [
        ("A", 5, at(0), at(2), 3),
        ("A", 5, at(7), at(10), 4),
    ]
    assert re.search(r"hashpartitioning\(.*, 11\)", get_executed_plan(runs_df))
    assert find_constant_runs(slots_df, 1).count() == 5
