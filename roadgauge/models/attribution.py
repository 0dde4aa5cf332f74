"""Feature attribution for random forest predictions.

Each split on the path from a tree's root to a leaf changes the prediction, and that change is
attributed to the split feature (Palczewska et al., "Interpreting random forest models using a
feature contribution method", 2013). The prediction is the mean root value plus all contributions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.models.forest import Forest
from roadgauge.operators.joins import lookup_join
from roadgauge.session import get_shuffle_partitions
from roadgauge.sources.scratch import materialize


def effect_columns(features: Sequence[str]) -> list[str]:
    """Return the names of the base value and contribution columns, which sum to the prediction."""
    return ["base_volume", *[f"{name}_effect" for name in features]]


def explain(forest: Forest, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the :func:`effect_columns` to a label-encoded DataFrame."""
    features = forest.features
    # Tree traversal is expensive relative to these narrow rows, so repartition to use all cores.
    distinct_df = df.select(features).distinct()
    distinct_df = distinct_df.repartition(
        get_shuffle_partitions(df.sparkSession), *features
    )
    effects_df = materialize(distinct_df.withColumn("effects", forest.effects()))
    effect_cols = [
        F.col("effects")[i].alias(name)
        for i, name in enumerate(effect_columns(features))
    ]
    return lookup_join(df, effects_df.select(*features, *effect_cols), features, keys)
