"""Connected components of a graph whose edges already point from larger to smaller ids.

Each iteration alternates the large-star and small-star operations of Kiveris et al. (SoCC 2014).
Nearly star-shaped graphs, such as those of near-duplicates, converge in one or two iterations, and
a chain needs logarithmically many. No component is ever collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest id, given edges to a smaller ``root``."""
    while True:
        edges = materialize(edges.distinct())
        parents_df = materialize(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        grandparents_df = parents_df.toDF("root", "grandparent")
        joined_df = lookup_join(
            lookup_join(edges, parents_df, ["node"], ["root"]),
            grandparents_df,
            ["root"],
            ["node"],
        )
        joined_df = materialize(joined_df)
        if joined_df.filter("root <> parent or grandparent is not null").isEmpty():
            return edges

        # Redirect each edge to its root's parent, and move a node's extra edges to its own parent.
        target = F.coalesce("grandparent", "root")
        source = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        endpoints = F.greatest(target, source).alias("node"), F.least(
            target, source
        ).alias("root")
        edges = joined_df.select(*endpoints).filter("node <> root")
