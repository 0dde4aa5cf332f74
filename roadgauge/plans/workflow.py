"""Orchestration of the build, train and score stages, which exchange data through files."""

import logging
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.errors import StageOrderError
from roadgauge.models.scoring import SCORED_COLUMNS, SCORED_SCHEMA
from roadgauge.models.training import TrainingSettings
from roadgauge.plans.dataset import build_readings_dataset
from roadgauge.plans.scoring import score_and_save
from roadgauge.plans.training import train_and_save
from roadgauge.session import create_small_df
from roadgauge.sources import filesystem
from roadgauge.sources.csv_exchange import read_export
from roadgauge.sources.journal import Journal
from roadgauge.sources.scratch import resolve_output_dir, scratch_scope
from roadgauge.sources.tables import table_path

log = logging.getLogger(__name__)

# Input tables that each stage reads in addition to the previous stage's output.
STAGE_INPUTS = {
    "build": ("sensor_feed", "locations", "holidays", "event_days", "hourly_weather"),
    "train": (),
    "score": ("scenarios",),
}
STAGES = tuple(STAGE_INPUTS)
LOG_SCHEMA = "run_no int, stage string, redone boolean, row_count bigint, usable_rows bigint, r2 double"


class Workflow:
    """A resumable three-stage pipeline that journals each stage's inputs in its work directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str,
        settings: TrainingSettings = TrainingSettings(),
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._work_dir = work_dir
        self._settings = settings
        self._dataset = f"{work_dir}/dataset"
        self._model = f"{work_dir}/model"
        self._progress = Journal(spark, f"{work_dir}/progress")
        self._counts = Journal(spark, f"{work_dir}/counts")

    def finished(self) -> list[str]:
        """Return the completed stages that are up to date with the current inputs and settings."""
        progress = self._progress.latest()
        return list(
            takewhile(
                lambda stage: progress.get(stage) == self._condition(stage), STAGES
            )
        )

    def resume(self) -> list[str]:
        """Run the first incomplete or stale stage and all downstream stages; return their names."""
        pending_stages = list(STAGES[len(self.finished()) :])
        for stage in pending_stages:
            self.run_stage(stage)
        return pending_stages

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it is up to date, and invalidate all downstream stages."""
        stage_index = STAGES.index(stage)
        progress = self._progress.latest()
        if not progress.keys() >= set(STAGES[:stage_index]):
            raise StageOrderError(
                f"run the {STAGES[stage_index - 1]} stage before the {stage} stage"
            )
        log.info("starting the %s stage", stage)
        # Fingerprint inputs before reading them, so that the next run detects a concurrent change.
        fingerprint = self._condition(stage)
        upstream_progress = {name: progress[name] for name in STAGES[:stage_index]}
        self._progress.append(upstream_progress)
        with scratch_scope(self._spark):
            (self._build, self._train, self._score)[stage_index]()
        self._progress.append({**upstream_progress, stage: fingerprint})

    def scored_requests(self) -> DataFrame:
        """Read the output of the score stage."""
        scored_df = self._spark.read.schema(SCORED_SCHEMA).parquet(
            f"{self._work_dir}/scored"
        )
        return scored_df.select(SCORED_COLUMNS)

    def log_run(self, executed_stages: Sequence[str]) -> None:
        """Append a run to the log, recording which stages ran and each stage's output metrics."""
        spark = self._spark
        log_dir = f"{self._work_dir}/runs"
        dataset_counts = self._dataset_counts()
        summary = (
            spark.read.schema("r2 double")
            .json(f"{self._model}/reports/summary")
            .first()
        )
        scored_counts = (
            self.scored_requests()
            .agg(F.count("*"), F.expr("count_if(status = 'ok')"))
            .first()
        )
        stage_metrics = [
            (*dataset_counts[:2], None),
            (*dataset_counts[2:], summary.r2),
            (*scored_counts, None),
        ]

        run_no = self.run_log().agg(F.zeroifnull(F.max("run_no"))).first()[0] + 1
        rows = [
            (run_no, stage, stage in executed_stages, *metrics)
            for stage, metrics in zip(STAGES, stage_metrics)
        ]
        create_small_df(spark, rows, LOG_SCHEMA).coalesce(1).write.parquet(
            log_dir, "append"
        )

    def run_log(self) -> DataFrame:
        """Return the run log, with one row per run and stage."""
        filesystem.make_dirs(self._spark, f"{self._work_dir}/runs")
        return self._spark.read.schema(LOG_SCHEMA).parquet(f"{self._work_dir}/runs")

    def _dataset_counts(self) -> list[int]:
        """Return the dataset's row counts: total, with volume, with weather and with both.

        Parsing the files is expensive, so the counts are cached until the files change.
        """
        path = f"{self._dataset}/readings"
        journal = self._counts
        fingerprint = filesystem.fingerprint(self._spark, path)
        cached = journal.latest()
        if cached.get("files") == fingerprint:
            return cached["rows"]
        has_volume = F.isnotnull("traffic_volume")
        has_weather = F.isnotnull("weather_condition")
        count_exprs = map(
            F.count_if, [F.lit(True), has_volume, has_weather, has_weather & has_volume]
        )
        row_counts = list(read_export(self._spark, path).agg(*count_exprs).first())
        journal.append({"files": fingerprint, "rows": row_counts})
        return row_counts

    def _condition(self, stage: str) -> dict[str, str | None]:
        paths = [table_path(self._data_dir, table) for table in STAGE_INPUTS[stage]]
        settings = repr(self._settings) if stage == "train" else None
        return {
            "inputs": filesystem.fingerprint(self._spark, *paths),
            "settings": settings,
        }

    def _build(self) -> None:
        build_readings_dataset(self._spark, self._data_dir, self._dataset)

    def _train(self) -> None:
        readings_path = f"{self._dataset}/readings"
        train_and_save(
            self._spark, readings_path, self._model, self._settings, csv=True
        )

    def _score(self) -> None:
        requests_path = table_path(self._data_dir, "scenarios")
        locations_path = table_path(self._data_dir, "locations")
        score_and_save(
            self._spark, self._model, requests_path, locations_path, self._work_dir
        )


def feed_to_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run from raw reports to scored requests, skipping stages already up to date in ``output``."""
    workflow = Workflow(
        spark, data_dir, resolve_output_dir(spark, output, "workflow"), settings
    )
    workflow.resume()
    return workflow.scored_requests()
