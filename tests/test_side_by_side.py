"""Check that jobs with multiple forests fit them concurrently."""

import threading
from types import SimpleNamespace

import pytest

from roadgauge.plans import training
from tests.tables import at, make_reading, write_data_dir


class AllFitsStarted(Exception):
    """Raised to abort a job once all of its fits have reached the barrier."""


def make_barrier_fit(num_fits: int):
    barrier = threading.Barrier(num_fits)

    def fit(*_):
        barrier.wait(timeout=30)
        raise AllFitsStarted

    return fit


@pytest.fixture(scope="module")
def quarter_dir(tmp_path_factory) -> str:
    readings = [
        make_reading(month, "A", at(month * 31 * 24), 100) for month in range(3)
    ]
    return write_data_dir(tmp_path_factory.mktemp("quarter"), readings=readings)


def test_candidate_and_current_models_are_fitted_concurrently(
    spark, quarter_dir, monkeypatch
):
    monkeypatch.setattr(training, "fit_bundle", make_barrier_fit(2))
    with pytest.raises(AllFitsStarted):
        training.retrain_and_promote(spark, quarter_dir)


def test_model_is_saved_and_evaluated_concurrently(spark):
    wait_at_barrier = make_barrier_fit(2)
    run = SimpleNamespace(rows=spark.range(0), bundle=None, summary=wait_at_barrier)
    with pytest.raises(AllFitsStarted):
        training._save_training_run(
            run, SimpleNamespace(path="model", save=wait_at_barrier)
        )
