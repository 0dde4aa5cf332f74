"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest hash. The graph shrinks by a
constant fraction on average, so even long paths converge in a logarithmic number of iterations,
and no component is ever collected into a single task.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize


def connected_components(edges: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the ``(node, other)`` edges.

    Self-loops are ignored, and each ``group_by`` group is treated as a separate graph. A component
    is identified by one of its nodes.
    """
    leader_maps = []
    edges = _canonicalize_edges(edges, group_by)
    for iteration in itertools.count():
        leader_maps.append(_choose_leaders(edges, group_by, iteration))
        edges = _canonicalize_edges(
            _contract_edges(edges, leader_maps[-1], group_by), group_by
        )
        if edges.isEmpty():
            break

    components = leader_maps.pop()
    for leaders in reversed(leader_maps):
        components = materialize(
            _relabel_nodes(leaders, "component", components, group_by, ["node"])
        )
    return components


def _canonicalize_edges(edges: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize(
        edges.filter("node <> other").select(*group_by, *endpoints).distinct()
    )


def _choose_leaders(edges: DataFrame, group_by: Sequence[str], seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    node_is_leader = F.xxhash64("node", F.lit(seed)) <= F.xxhash64("other", F.lit(seed))
    candidates = edges.select(
        *group_by,
        F.explode(F.array("node", "other")).alias("node"),
        F.when(node_is_leader, edges["node"]).otherwise(edges["other"]).alias("leader"),
    )
    leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed)))
    return materialize(
        candidates.groupBy(*group_by, "node").agg(leader.alias("component"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    edges = _relabel_nodes(edges, "node", leaders, group_by, ["other"])
    return _relabel_nodes(edges, "other", leaders, group_by, ["node"])


def _relabel_nodes(
    df: DataFrame,
    column: str,
    leaders: DataFrame,
    group_by: Sequence[str],
    salt_by: Sequence[str],
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    mapping = leaders.select(
        *group_by, F.col("node").alias(column), F.col("component").alias("_new")
    )
    joined = lookup_join(df, mapping, [*group_by, column], salt_by)
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
