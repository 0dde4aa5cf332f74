"""Metrics collected with ``DataFrame.observe`` during an existing action, avoiding an extra scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation

from roadgauge.session import create_small_df


class ObservedMetrics:
    """Global aggregates computed during the first action on a DataFrame.

    Call :meth:`watch` just before the write. Spark counts each final-stage task exactly once, even
    if it is retried, but does not guarantee this for earlier stages.
    """

    def __init__(self, agg_exprs: Sequence[Column]) -> None:
        self._measures = agg_exprs
        self._observation = Observation()
        self._layout: DataFrame | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with the observation attached and its rows unchanged."""
        self._layout = df.agg(*self._measures)
        return df.observe(self._observation, *self._measures)

    def report(self) -> DataFrame:
        """Return the metrics as one row. Blocks until an action on the observed data completes."""
        metrics = self._observation.get
        row = [metrics[name] for name in self._layout.columns]
        return create_small_df(
            self._layout.sparkSession, [row], self._layout.schema.toDDL()
        )
