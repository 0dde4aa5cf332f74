"""Tests for skewed lookup joins, prefix sums, medians and label encoding."""

import re
import statistics

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadgauge.operators import encoding, ordering
from roadgauge.operators.joins import can_broadcast, lookup_join
from roadgauge.plans.feed import enrich_locations, map_layer
from roadgauge.session import create_small_df
from roadgauge.sources.scratch import materialize
from tests.compare import get_executed_plan
from tests.tables import at, write_data_dir


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with auto-broadcast and partition coalescing off to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def run_skewed_lookup(session):
    join_key = F.when(F.col("id") % 2 == 0, 7).when(
        F.col("id") % 101 > 0, F.col("id") % 1_000
    )
    fact_df = session.range(40_000).withColumn("key", join_key.cast("int"))
    lookup_df = session.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    return lookup_join(fact_df, lookup_df, ["key"], ["id"])


def test_salted_join_matches_broadcast_join(spark, uncoalesced):
    def collect_joined_rows(session):
        return sorted(run_skewed_lookup(session).select("id", "key", "twice").collect())

    assert collect_joined_rows(uncoalesced) == collect_joined_rows(spark)


def test_hot_key_is_spread_across_partitions(uncoalesced):
    joined_df = run_skewed_lookup(uncoalesced).withColumn(
        "partition", F.spark_partition_id()
    )
    sizes = (
        joined_df.groupBy("partition")
        .agg(F.count("*").alias("rows"), F.max("twice"))
        .collect()
    )
    assert max(row.rows for row in sizes) < 40_000 / 4


def test_can_broadcast_uses_uncompressed_size(spark):
    wide_df = materialize(
        spark.range(200_000).withColumn("description", F.lit("x" * 1_000))
    )
    assert not can_broadcast(wide_df)
    assert can_broadcast(wide_df.select("id"))


def test_highly_compressed_locations_table_is_not_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    locations = [(f"L{n}", "Road", 0.0, 0.0, 1, "x" * 10_000) for n in range(500)]
    reports = [(1, "L1", at(0), 5.0, at(1))]
    data_dir = write_data_dir(tmp_path, locations=locations, sensor_feed=reports)
    assert (tmp_path / "locations.parquet").stat().st_size < 10_000
    for job in (enrich_locations, map_layer):
        result_df = job(session, data_dir)
        assert result_df.collect()
        assert not re.search(
            r"BroadcastHashJoin \[location_id#\d+\]", get_executed_plan(result_df)
        )


def test_weather_codes_are_broadcast_regardless_of_location_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    df = session.range(5_000).selectExpr("md5(string(id))", "'Clear'")
    vocabulary = encoding.fit_vocabulary(df.toDF(*encoding.ENCODERS.values()))
    assert can_broadcast(encoding.get_encoder_codes(vocabulary, "weather"))
    assert not can_broadcast(encoding.get_encoder_codes(vocabulary, "location"))


def test_prefix_sum_accumulates_across_partitions(uncoalesced):
    totals_df = ordering.add_exclusive_prefix_sum(
        uncoalesced.range(500), ["id"], F.col("id"), "before"
    )
    assert sorted(totals_df.collect()) == [(n, n * (n - 1) // 2) for n in range(500)]


@pytest.mark.parametrize("count", [1, 2, 400, 401])
def test_global_median_is_exact(uncoalesced, count):
    values = [n * n % 97 for n in range(count)]
    df = create_small_df(
        uncoalesced, [[None], *[[value] for value in values]], "value bigint"
    )
    assert ordering.compute_exact_medians(
        df, [], "value"
    ).first().median == statistics.median(values)


def create_location_weather_df(session, pairs):
    return create_small_df(
        session, pairs, "location_id string, weather_condition string"
    )


def test_codes_follow_code_point_order_across_partitions(uncoalesced):
    names = ["", "Z", "a", "É", "～", "\U0001f697", *[f"site {n}" for n in range(200)]]
    df = create_location_weather_df(
        uncoalesced, [*[(n, "Rainy") for n in names], ("a", "Clear"), ("b", None)]
    )
    assert sorted(encoding.fit_vocabulary(df).collect()) == [
        *[("location", name, code) for code, name in enumerate(sorted(names))],
        ("weather", "Clear", 0),
        ("weather", "Rainy", 1),
    ]


def test_unseen_label_encodes_as_null_or_raises_in_strict_mode(spark):
    vocabulary = encoding.fit_vocabulary(
        create_location_weather_df(spark, [("a", "Clear")])
    )
    unseen_df = create_location_weather_df(spark, [("a", "Snow")])
    assert (
        encoding.encode_labels(unseen_df, vocabulary, ["location_id"])
        .first()
        .weather_code
        is None
    )
    with pytest.raises(PySparkException, match="unseen weather label: Snow"):
        encoding.encode_labels(
            unseen_df, vocabulary, ["location_id"], strict=True
        ).collect()


def test_strict_enrichment_raises_on_unknown_location_id(spark, awkward_dir):
    with pytest.raises(PySparkException, match="unknown location id"):
        enrich_locations(spark, awkward_dir, strict=True).count()
