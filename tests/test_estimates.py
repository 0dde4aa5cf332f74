"""Tests for sketches, calibrated factors and clustering on typical and edge-case data."""

import math

import numpy as np
import pytest
from roadgauge.plans.baseline import calibrate_baseline_factors
from roadgauge.plans.congestion import location_profile_clusters
from roadgauge.plans.quality import approx_daily_coverage
from roadgauge.plans.summaries import QUANTILES, approx_volume_quantiles
from roadgauge.sources.tables import load
from tests.compare import connect_duckdb
from tests.tables import at, make_reading, write_data_dir


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        groups = connection.sql(
            """SELECT coalesce(location_id, 'all'), list(traffic_volume) FROM readings
               WHERE traffic_volume IS NOT NULL GROUP BY ROLLUP (location_id)"""
        ).fetchall()
    estimates = {
        row.group_value: row
        for row in approx_volume_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for group, volumes in groups:
        assert estimates[group].observed_rows == len(volumes)
        for name, quantile in QUANTILES.items():
            value = estimates[group][name]
            assert value in volumes
            assert np.less(volumes, value).mean() <= quantile + 0.01
            assert np.less_equal(volumes, value).mean() >= quantile - 0.01


def test_approx_coverage_is_close_to_exact_counts(spark, data_dir, tmp_path):
    with connect_duckdb(data_dir) as connection:
        exact = connection.sql(
            """SELECT coalesce(reading_ts::DATE::VARCHAR, 'all'), count(*),
                      count(DISTINCT location_id),
                      count(DISTINCT (location_id, date_trunc('hour', reading_ts)))
               FROM sensor_feed
               WHERE location_id IS NOT NULL AND reading_ts IS NOT NULL AND isfinite(raw_volume)
               GROUP BY ROLLUP (reading_ts::DATE) ORDER BY 1"""
        ).fetchall()
    estimated = sorted(approx_daily_coverage(spark, data_dir, str(tmp_path)).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
    assert spark.read.parquet(f"{tmp_path}/daily_sketches").count() == len(exact) - 1


def test_estimates_handle_empty_input(spark, empty_dir):
    assert approx_daily_coverage(spark, empty_dir).collect() == [("all", 0, 0, 0)]
    assert approx_volume_quantiles(spark, empty_dir).collect() == [
        ("all", "all", 0, *[None] * 3)
    ]
    assert calibrate_baseline_factors(spark, empty_dir).isEmpty()
    assert location_profile_clusters(spark, empty_dir).isEmpty()


def test_profiles_are_assigned_to_nearest_centroid(spark, medium_dir):
    with connect_duckdb(medium_dir) as connection:
        hourly_means = connection.sql(
            """SELECT location_id, list(mean ORDER BY hour_of_day)
               FROM (SELECT location_id, hour_of_day, avg(traffic_volume) AS mean FROM readings
                     WHERE traffic_volume > 0 AND is_holiday = 0 AND is_major_event = 0
                     GROUP BY ALL)
               GROUP BY location_id HAVING count(*) = 24 ORDER BY location_id"""
        ).fetchall()
    rows = sorted(location_profile_clusters(spark, medium_dir).collect())
    location_ids, profiles, clusters, distances = map(np.array, zip(*rows))
    assert location_ids.tolist() == [location_id for location_id, _ in hourly_means]
    assert profiles == pytest.approx(
        np.array([np.divide(means, sum(means)) for _, means in hourly_means])
    )

    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert centroid_distances.argmin(axis=1).tolist() == clusters.tolist()
    assert distances == pytest.approx(centroid_distances.min(axis=1))


@pytest.mark.parametrize("peaks", [[8, 8], [8, 8, 8, 17, 17], [8] * 30 + [9, 10, 11]])
def test_few_distinct_profiles_get_one_cluster_each(spark, tmp_path, peaks):
    rows = [
        make_reading(
            site * 24 + hour, f"L{site:02d}", at(hour), 900 if hour == peak else 100
        )
        for site, peak in enumerate(peaks)
        for hour in range(24)
    ]
    data_dir = write_data_dir(
        tmp_path, readings=[*rows, make_reading(-1, "partial", at(0), 5)]
    )
    cluster_ids = [
        row.cluster_id
        for row in sorted(location_profile_clusters(spark, data_dir).collect())
    ]
    assert set(cluster_ids) == set(range(len(set(peaks))))
    assert len(set(zip(peaks, cluster_ids, strict=True))) == len(set(peaks))
