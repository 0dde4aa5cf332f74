"""Capture the intermediate tables a job materializes, for use in scalability tests."""

from pyspark.sql import DataFrame

from roadgauge.sources import scratch


def capture_materialized_tables(monkeypatch) -> list[tuple[list[str], int, str]]:
    """Return a list that collects (columns, row count, physical plan) as each table is materialized."""
    materialized_tables = []
    original_store = scratch._store

    def store_and_record(spark, path: str, df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().executedPlan().toString()
        stored_df = original_store(spark, path, df)
        materialized_tables.append((stored_df.columns, stored_df.count(), plan))
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_record)
    return materialized_tables
