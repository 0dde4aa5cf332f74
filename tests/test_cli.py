"""Tests for the CLI and the end-to-end workflow from raw sensor reports to scored requests."""

from dataclasses import replace
from unittest import mock

import pytest

from roadgauge.cli import main
from roadgauge.errors import RoadgaugeError
from roadgauge.models.bundle import ModelStore
from roadgauge.plans import congestion_sql, workflow
from roadgauge.plans.workflow import Workflow
from roadgauge.sources.tables import load
from tests.compare import assert_matches_sql
from tests.tables import (
    FAST_TRAINING_SETTINGS,
    at,
    write_landing_file,
    write_parquet_file,
    write_data_dir,
)

pytestmark = pytest.mark.usefixtures("spark")

FAST_TRAINING_ARGS = "--trees 3 --max-depth 6"


def run(command: str) -> int:
    return main(command.split())


def test_run_log_records_stage_metrics_for_each_run(spark, tmp_path):
    reports = [
        (n, "A", at(n), 900.0 if n % 24 < 12 else 90.0, at(n + 1))
        for n in range(2, 480)
    ]
    requests = [(1, at(0), at(0).date(), 8, "A Road", "Clear")] * 2 + [(2, at(0))]
    data_dir = write_data_dir(
        tmp_path / "data",
        locations=[("A", "A Road")],
        hourly_weather=[(at(hour), "Clear") for hour in range(1, 470)],
        sensor_feed=reports,
        scenarios=requests,
    )
    pipeline = Workflow(spark, data_dir, f"{tmp_path}/work", FAST_TRAINING_SETTINGS)
    pipeline.log_run(pipeline.resume())
    write_parquet_file(
        tmp_path / "data/scenarios.parquet",
        "scenarios",
        [*requests, (3, *requests[0][1:])],
    )
    pipeline.log_run(pipeline.resume())

    log = sorted(pipeline.run_log().collect())
    assert [row[:5] for row in log] == [
        (1, "build", True, 480, 478),
        (1, "score", True, 2, 1),
        (1, "train", True, 469, 468),
        (2, "build", False, 480, 478),
        (2, "score", True, 3, 2),
        (2, "train", False, 469, 468),
    ]
    assert [row.r2 for row in log] == [None, None, log[2].r2] * 2 and log[2].r2 > 0.85


def test_train_passes_one_record_per_line_flag_to_csv_reader(tmp_path):
    with mock.patch(
        "roadgauge.plans.training.read_export", side_effect=RoadgaugeError
    ) as mock_read:
        run(
            f"train --csv --one-record-per-line --readings large.csv --model {tmp_path}"
        )
    assert mock_read.call_args.args[1:] == ("large.csv", True)


def test_build_train_and_score_run_end_to_end(spark, awkward_dir, tmp_path, capsys):
    assert run(f"build --data {awkward_dir} --output {tmp_path}/set") == 0
    assert (
        run(
            f"train --csv --readings {tmp_path}/set/readings --model {tmp_path}/m {FAST_TRAINING_ARGS}"
        )
        == 0
    )
    assert ModelStore(spark, f"{tmp_path}/m").load().forest.facts.trees == 3
    requests_arg = f"--requests {awkward_dir}/scenarios.parquet"
    locations_arg = f"--locations {awkward_dir}/locations.parquet"
    assert (
        run(
            f"score --model {tmp_path}/m {requests_arg} {locations_arg} --output {tmp_path}"
        )
        == 0
    )
    assert (tmp_path / "scored" / "status=ok").is_dir()
    assert (tmp_path / "scored" / "status=bad_time").is_dir()
    assert "predicted_volume" in capsys.readouterr().out


def test_runs_job_by_name(spark, small_dir, tmp_path, capsys):
    assert run("list") == 0
    assert "peak_hours" in capsys.readouterr().out
    assert run(f"job peak_hours --data {small_dir} --result {tmp_path}/r") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/r"), congestion_sql.PEAK_HOURS, small_dir
    )


def test_runs_stream_by_name(awkward_dir, tmp_path, capsys):
    write_landing_file(tmp_path, "sensor_feed", [(1, "HUB", at(8), 640.5, at(9))])
    assert (
        run(
            f"stream live --data {awkward_dir} --landing {tmp_path} --output {tmp_path}/o"
        )
        == 0
    )
    assert "High Traffic" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "score --model {0} --requests r --locations l --output {0}/o",
            "no saved model",
        ),
        ("run --data d --work {0} --stage score", "run the train stage before"),
        ("build --data {0} --output {0}/o", "there is no"),
        ("job peak_hours --data d --model {0}", "takes no --model"),
        ("stream live --landing {0} --output {0}/o", "needs --data"),
    ],
)
def test_invalid_usage_exits_with_error_message(tmp_path, capsys, command, message):
    assert run(command.format(tmp_path)) == 1
    assert message in capsys.readouterr().err
