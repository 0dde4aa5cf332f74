"""Test that bulk prediction co-locates similar rows without changing their predictions."""

from pyspark.sql import functions as F
from roadgauge.models.forest import ForestSettings, fit_forest
from roadgauge.sources.tables import load


def test_bulk_prediction_colocates_rows_by_hour_and_matches_predict(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    feature_exprs = ["nullif(id % 25, 24) as hour", "id div 250 as location_code"]
    df = session.range(5_000, numPartitions=8).selectExpr(
        "id", *feature_exprs, "sin(id) as y"
    )
    forest = fit_forest(
        df, "y", ForestSettings(trees=1, max_depth=4), ["hour", "location_code"]
    )
    predictions_df = forest.predict_in_bulk(df, ["id"])
    assert sorted(predictions_df.collect()) == sorted(forest.predict(df).collect())
    hour_partitions = (
        predictions_df.select("hour", F.spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert (
        len({row.task for row in hour_partitions}) == 8
        and len(hour_partitions) < 25 + 8
    )
