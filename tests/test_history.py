"""Test that incremental jobs do not lose or duplicate data when interrupted or rerun."""

from unittest import mock

from roadgauge.operators.history import DailySummary
from roadgauge.plans import history
from roadgauge.sources.tables import load
from tests.tables import at, make_reading, write_data_dir


def test_incremental_run_applies_corrections_and_retractions(spark, tmp_path):
    def run_summary(reports: list) -> list:
        data_dir = write_data_dir(
            tmp_path / f"data-{len(reports)}", sensor_feed=reports
        )
        return history.incremental_daily_summary(
            spark, data_dir, f"{tmp_path}/out"
        ).collect()

    initial = [(1, "A", at(0), 100.0, at(1)), (2, "A", at(1), 200.0, at(2))]
    same_ts_correction = (3, "A", at(1), 50.0, at(2))
    retraction = (4, "A", at(0), None, at(90))
    assert run_summary(initial) == [("A", at(0).date(), 2, 2, 300, 200)]
    assert run_summary([*initial, same_ts_correction, retraction]) == [
        ("A", at(0).date(), 2, 1, 50, 50)
    ]


def test_late_file_with_earlier_received_timestamp_is_processed_once(spark, tmp_path):
    def compute_total_volume(reports: list) -> int:
        data_dir = write_data_dir(
            tmp_path / f"data-{len(reports)}", sensor_feed=reports
        )
        summary_df = history.incremental_daily_summary(
            spark, data_dir, f"{tmp_path}/out"
        )
        return summary_df.first().total_volume

    initial = (1, "A", at(0), 100.0, at(70))
    late = (2, "A", at(1), 50.0, at(2))
    assert compute_total_volume([initial]) == 100
    assert compute_total_volume([initial, late]) == 150
    with mock.patch.object(DailySummary, "apply") as mock_apply:
        assert compute_total_volume([initial, late]) == 150
    mock_apply.assert_not_called()


def test_replayed_batch_does_not_overwrite_newer_correction(spark, tmp_path):
    def upsert(report: tuple) -> tuple:
        tables = {"readings": [make_reading(0, "A", at(0), 7)], "sensor_feed": [report]}
        data_dir = write_data_dir(tmp_path / f"data-{report[0]}", **tables)
        return history.upsert_feed_into_history(
            spark, data_dir, f"{tmp_path}/out"
        ).first()[2:]

    original = (1, "A", at(0), 100.0, at(1))
    correction = (2, "A", at(0), 500.0, at(5))
    assert upsert(original) == (100, "updated")
    assert upsert(correction) == upsert(original) == (500, "updated")
    assert upsert((3, "A", at(0), None, at(5))) == upsert(correction) == (7, "kept")
