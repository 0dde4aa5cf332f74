"""Test that exact sampling scans once and materializes its result, since hashing is expensive."""

import hashlib

import pytest
from pyspark.sql import functions as F

from roadgauge.models import training
from roadgauge.models.training import TrainingSettings, prepare_training_set
from roadgauge.operators import sampling
from roadgauge.operators.encoding import FEATURES, encode_readings
from roadgauge.sources.tables import load
from tests.tables import at, make_reading, write_data_dir
from tests.work import capture_materialized_tables


@pytest.mark.parametrize("wanted", [1, 8_000, 20_000])
def test_exact_sample_selects_lowest_hashes_in_one_pass(spark, monkeypatch, wanted):
    monkeypatch.setattr(sampling, "_count_by_prefix", None)
    df = spark.range(20_000)
    sample_filter = sampling.build_exact_sample_filter(
        df, sampling.ticket(["id"], "mask"), lambda _: wanted
    )
    ids_by_hash = sorted(
        range(20_000), key=lambda n: hashlib.md5(b"mask|42|%d" % n).hexdigest()
    )
    assert {row.id for row in df.filter(sample_filter).collect()} == set(
        ids_by_hash[:wanted]
    )


@pytest.mark.parametrize("start", ["0", "f"])
def test_sample_is_exact_when_cutoff_is_far_from_estimate(spark, start):
    df = spark.range(1_000)
    hash_col = F.format_string(f"{start}%031x", "id")
    sample_filter = sampling.build_exact_sample_filter(df, hash_col, lambda _: 400)
    assert {row.id for row in df.filter(sample_filter).collect()} == set(range(400))


def test_training_set_imputation_does_not_recompute_hashes(spark, monkeypatch):
    feature_exprs = [f"int(id % 3) as {name}" for name in FEATURES]
    encoded_df = spark.range(300).selectExpr(
        "id as reading_id", *feature_exprs, "id as traffic_volume"
    )
    materialized = capture_materialized_tables(monkeypatch)
    assert (
        prepare_training_set(encoded_df).rows.filter("masked and label >= 0").count()
        == 120
    )
    assert sum("md5" in plan for *_, plan in materialized) == 1


@pytest.fixture(scope="module")
def gappy_dir(tmp_path_factory) -> str:
    """Write 100 readings for each of three locations, with a null volume in every tenth row."""
    rows = [
        make_reading(n, "ABC"[n % 3], at(n // 3), n if n % 10 else None)
        for n in range(300)
    ]
    return write_data_dir(tmp_path_factory.mktemp("gappy"), readings=rows)


@pytest.mark.parametrize("split_first", [False, True])
def test_training_materializes_mask_and_split_with_encoded_rows(
    spark, gappy_dir, monkeypatch, split_first
):
    readings_df = load(spark, gappy_dir, "readings")
    training_rows = []
    settings = TrainingSettings(split_first=split_first)
    expected_df = prepare_training_set(encode_readings(readings_df)[0], settings).rows

    def fake_fit_forest(df, *_):
        training_rows.extend(df.collect())
        raise InterruptedError

    monkeypatch.setattr(training, "fit_forest", fake_fit_forest)
    materialized = capture_materialized_tables(monkeypatch)
    with pytest.raises(InterruptedError):
        training.train(readings_df, settings)
    assert sorted(training_rows) == sorted(
        expected_df.filter("split = 'train'").collect()
    )
    assert all(
        "masked" in columns
        for columns, *_ in materialized
        if "traffic_volume" in columns
    )


def test_presampled_readings_skip_materialization_and_give_same_reports(
    spark, gappy_dir, monkeypatch
):
    expected = prepare_training_set(
        encode_readings(load(spark, gappy_dir, "readings"))[0]
    )
    materialized = capture_materialized_tables(monkeypatch)
    prepared = prepare_training_set(expected.rows.drop("label"), is_drawn=True)
    assert max(count for _, count, _ in materialized) < 300
    assert sorted(prepared.rows.collect()) == sorted(expected.rows.collect())
    for name, report_df in expected.reports.items():
        assert prepared.reports[name].first().asDict() == report_df.first().asDict()
