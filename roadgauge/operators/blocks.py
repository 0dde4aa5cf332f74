"""Exact k-nearest-neighbour search over numeric features, which may be fractional or missing.

1. Rows are grouped into *cells* of identical features. Each cell keeps its first k donors and is
   queried only once.
2. Cells are sorted along a Hilbert curve and split into equal-sized *blocks*, regardless of skew.
   The bounding boxes of each block's donors form the leaves of a packed R-tree of DataFrames.
3. Each *gap* (a cell with a missing target) first searches its home block on the curve. The k-th
   smallest distance found there becomes its search radius.
4. The gap then traverses the R-tree through joins and searches the other blocks within its radius.
5. Within a block, a task builds a k-d tree of the donors and scans only leaves within the radius.

Distances use only a gap's non-missing features, so missing coordinates make bounding-box pruning
ineffective. The most frequent missingness patterns therefore get their own *view*, a projection of
the donors without those features. Rarer patterns search the complete view, which is still exact
but scans more blocks.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.functions.columns import is_finite
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.ordering import add_row_numbers
from roadgauge.session import get_shuffle_partitions
from roadgauge.sources.scratch import materialize, scratch_scope

BLOCK_ROWS = 32_768
FAN_OUT = 16
# Each view requires an additional copy of the donors.
MAX_VIEWS = 8
# Squared distances are rounded to this many decimals so floating-point error cannot break ties.
DECIMALS = 9
# The Hilbert curve has a resolution of 2 ** -16, whose square is below that precision.
_CURVE_STEPS = 2.0**16
_CURVE_LIMIT = 2.0**61 / _CURVE_STEPS
# Per-task settings: the query batch size and the minimum number of donors per k-d tree leaf.
_GAPS_PER_BATCH = 1024
_BOX_DONORS = 384


def build_coordinate_columns(features: Sequence[str]) -> dict[str, Column]:
    """Cast features to double coordinates, mapping null and non-finite values to NaN."""
    return {
        f"_x{i}": F.when(is_finite(name), F.col(name).cast("double") + 0.0).otherwise(
            math.nan
        )
        for i, name in enumerate(features)
    }


class BlockKnnSearch:
    """Finds the k nearest donors of each gap, breaking ties by ascending ``keys``."""

    def __init__(
        self,
        features: Sequence[str],
        keys: Sequence[str],
        k: int,
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        if k < 1 or not features:
            raise ValueError("at least one neighbour and one feature are needed")
        self._coordinates = build_coordinate_columns(features)
        self._axes = list(self._coordinates)
        self._keys = list(keys)
        self._k, self._block_rows = k, block_rows

    def nearest(self, rows: DataFrame, target: str) -> DataFrame:
        """Return each distinct gap's coordinates and its ``neighbours``, sorted by distance.

        Coordinates come from :func:`build_coordinate_columns`. Gaps are rows with a null
        ``target``; donors are rows with a target and no missing features. Each neighbour is a
        struct of ``distance_sq``, ``donor`` (the donor's keys) and ``value``. The result is empty
        if there are no donors.
        """
        points = rows.select(
            *[column.alias(axis) for axis, column in self._coordinates.items()],
            F.struct(*self._keys).alias("donor"),
            F.col(target).cast("double").alias("value"),
        )
        with scratch_scope(rows.sparkSession) as persist_result:
            cells = self._in_blocks(self._cells(points), points)
            donors, gaps = cells.filter("value is not null"), cells.filter(
                "value is null"
            )
            gaps = gaps.withColumn("radius", F.lit(math.inf))
            home_matches = materialize(self._search(gaps, donors))

            radius = F.coalesce(
                F.get("neighbours", self._k - 1)["distance_sq"], F.lit(math.inf)
            )
            queries = home_matches.withColumns(
                {"home": F.col("block"), "radius": radius}
            )
            probes = self._descend(queries, self._tree(donors)).filter("block <> home")
            candidates = home_matches.unionByName(self._search(probes, donors))
            top_k = F.slice(
                F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, self._k
            )
            nearest = candidates.groupBy(self._axes).agg(top_k.alias("neighbours"))
            return persist_result(nearest.filter(F.size("neighbours") > 0))

    def _cells(self, points: DataFrame) -> DataFrame:
        """Return distinct gaps with their view, and the first k donors per cell in each view."""
        full_view = "1" * len(self._axes)
        pattern = F.concat(
            *[F.when(F.isnan(axis), "0").otherwise("1") for axis in self._axes]
        )
        gaps = materialize(points.filter("value is null").select(self._axes).distinct())
        view_counts = (
            gaps.groupBy(pattern.alias("view")).count().orderBy(F.desc("count"), "view")
        )
        views = [row.view for row in view_counts.take(MAX_VIEWS + 1)]
        if len(views) > MAX_VIEWS:
            views = sorted({*views[: MAX_VIEWS - 1], full_view})

        projected_axes = {
            axis: F.when(F.substring("view", pos, 1) == "1", F.col(axis)).otherwise(
                math.nan
            )
            for pos, axis in enumerate(self._axes, start=1)
        }
        # Lead with a hash: Spark sorts fastest when the first sort key has high cardinality.
        cell_window = Window.partitionBy(
            F.hash("view", *self._axes), "view", *self._axes
        )
        donor_rank = F.row_number().over(cell_window.orderBy("donor"))
        donors = (
            points.filter(F.isnotnull("value") & (pattern == full_view))
            .withColumn("view", F.explode(F.lit(views).cast("array<string>")))
            .withColumns(projected_axes)
            .withColumn("turn", donor_rank)
            .filter(F.col("turn") <= self._k)
        )
        gaps = gaps.withColumn(
            "view", F.when(pattern.isin(views), pattern).otherwise(full_view)
        )
        return donors.drop("turn").unionByName(gaps, allowMissingColumns=True)

    def _in_blocks(self, cells: DataFrame, points: DataFrame) -> DataFrame:
        """Add each cell's ``rank`` and ``block`` on a Hilbert curve spanning the points."""
        coords = [F.nanvl(axis, F.lit(None)) for axis in self._axes]
        bounds = [
            F.array([F.zeroifnull(agg(axis)) for axis in coords])
            for agg in (F.min, F.max)
        ]
        low, high = np.clip(points.agg(*bounds).first(), -_CURVE_LIMIT, _CURVE_LIMIT)

        @F.arrow_udf("binary")
        def hilbert_key(*axes: pa.Array) -> pa.Array:
            return _compute_hilbert_keys(
                np.array([axis.to_numpy() for axis in axes]), low, high
            )

        # Hash the view to two bytes to keep the leading sort key short and the sort fast.
        key = F.concat(
            F.unhex(F.lpad(F.hex(F.crc32("view") % 65536), 4, "0")),
            hilbert_key(*self._axes),
        )
        keyed = materialize(cells.withColumn("curve", key))
        ranked = add_row_numbers(
            keyed, ["curve", "view", *self._axes, "donor"], "rank"
        ).drop("curve")
        return ranked.withColumn("block", F.expr(f"rank div {self._block_rows}"))

    def _tree(self, donors: DataFrame) -> list[DataFrame]:
        """Build the R-tree levels, root first. Each row is a ``child`` and its bounding box."""
        bounds = {
            f"{prefix}{axis}": F.col(axis)
            for axis in self._axes
            for prefix in ("min", "max")
        }
        box_aggs = [
            F.sum("size").alias("size"),
            *[
                (F.min if name.startswith("min") else F.max)(name).alias(name)
                for name in bounds
            ],
        ]
        boxes = donors.withColumns({**bounds, "size": F.lit(1)}).groupBy(
            "view", "block"
        )
        boxes = materialize(boxes.agg(*box_aggs))
        max_block = boxes.agg(F.zeroifnull(F.max("block"))).first()[0]
        levels = []
        while max_block or not levels:
            parent_cols = {
                "child": F.col("block"),
                "block": F.expr(f"block div {FAN_OUT}"),
            }
            levels.insert(0, boxes.withColumns(parent_cols))
            if max_block := max_block // FAN_OUT:
                boxes = materialize(levels[0].groupBy("view", "block").agg(*box_aggs))
        return levels

    def _descend(self, queries: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
        """Traverse the R-tree, returning one row per query and block within its radius."""
        query_cols = ["view", *self._axes, "rank", "home", "radius"]
        frontier = queries.selectExpr(*query_cols, "0L as block", "0D as least")
        expand_node = partial(_descend_to_children, self._axes, self._k)
        for level in levels:
            frontier = materialize(
                self._meet(frontier, level, expand_node, frontier)
                .withColumn("radius", F.min("radius").over(Window.partitionBy("rank")))
                .filter(F.col("least") <= _add_rounding_tolerance(F.col("radius")))
            )
        return frontier

    def _search(self, queries: DataFrame, donors: DataFrame) -> DataFrame:
        """Find each query's ``neighbours`` in its block, limited to its search radius."""
        queries = queries.select("view", "block", *self._axes, "rank", "radius")
        neighbours = F.array(
            F.struct(F.lit(0.0).alias("distance_sq"), "donor", "value")
        )
        schema_df = donors.select(*queries.columns[:-1], neighbours.alias("neighbours"))
        search = partial(_search_block, self._axes, self._k)
        return self._meet(queries, donors.drop("rank"), search, schema_df)

    def _meet(
        self,
        queries: DataFrame,
        block_data: DataFrame,
        cogroup_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema_df: DataFrame,
    ) -> DataFrame:
        """Cogroup queries with their block's data and apply ``cogroup_fn``, salting hot blocks."""
        block_key = ["block", "view"]
        salted_key = ["block", "view", "party"]
        num_salts = F.ceil(F.count("*") / self._block_rows).alias("parties")
        salt_counts = materialize(queries.groupBy(block_key).agg(num_salts))
        salted_queries = lookup_join(
            queries, salt_counts, block_key, ["rank"], "inner"
        ).select(*queries.columns, F.pmod(F.xxhash64("rank"), "parties").alias("party"))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
        block_data = (
            block_data.join(salt_counts, block_key)
            .withColumn("party", all_salts)
            .drop("parties")
        )
        # Small inputs can be compute-heavy, so repartition explicitly rather than by data size.
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        salted_queries, block_data = (
            df.toDF(*df.columns)
            .repartition(num_partitions, *salted_key)
            .groupBy(salted_key)
            for df in (salted_queries, block_data)
        )
        return salted_queries.cogroup(block_data).applyInArrow(
            lambda left, right: cogroup_fn(left.drop_columns("party"), right),
            schema_df.schema.simpleString(),
        )


def _add_rounding_tolerance(distance_sq: Column | np.ndarray) -> Column | np.ndarray:
    """Return an upper bound on all squared distances that round to at most ``distance_sq``."""
    return distance_sq * (1 + 1e-12) + 2 * 10.0**-DECIMALS


def _compute_hilbert_keys(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> pa.Array:
    """Compute the Hilbert index of each column of ``points`` (Skilling, 2004).

    All axes share one scale, and the curve has just enough levels to span ``low`` to ``high``.
    """
    levels = max(int((high - low).max() * _CURVE_STEPS).bit_length(), 1)
    offsets = np.fmax(np.minimum(points, high[:, None]) - low[:, None], 0)
    axes = (offsets * _CURVE_STEPS).astype(np.uint32 if levels <= 32 else np.uint64)
    keys = np.zeros((math.ceil(levels * len(axes) / 8), points.shape[1]), np.uint8)
    key_bit = np.zeros(points.shape[1], np.uint8)
    bit_pos = 0
    for level in reversed(range(levels)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            key_bit ^= bit.astype(np.uint8)
            keys[bit_pos // 8] |= key_bit * (128 >> bit_pos % 8)
            bit_pos += 1
            invert_mask = bit * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    buffers = [None, pa.py_buffer(keys.T.tobytes())]
    return pa.Array.from_buffers(pa.binary(len(keys)), keys.shape[1], buffers).cast(
        pa.binary()
    )


def _descend_to_children(
    axes: Sequence[str], k: int, gaps: pa.Table, boxes: pa.Table
) -> pa.Table:
    """Expand each gap at an R-tree node into one row per child within its radius.

    If a box holds at least k donors, the distance to its farthest corner bounds the k-th neighbour
    distance. This tightens the radius of gaps whose home block gave a loose initial bound.
    """
    min_dist_sq, max_dist_sq = np.zeros((2, len(gaps), len(boxes)))
    with np.errstate(over="ignore"):
        for axis in axes:
            coord = gaps[axis].to_numpy()[:, None]
            below = boxes[f"min{axis}"].to_numpy() - coord
            above = coord - boxes[f"max{axis}"].to_numpy()
            min_dist_sq += np.square(np.fmax(np.maximum(below, above), 0))
            max_dist_sq += np.fmax(np.square(np.minimum(below, above)), 0)
        upper_bound = max_dist_sq[:, boxes["size"].to_numpy() >= k].min(
            axis=1, initial=np.inf
        )
        radius = np.minimum(gaps["radius"].to_numpy(), upper_bound)
        gap_idx, box_idx = np.nonzero(
            min_dist_sq <= _add_rounding_tolerance(radius)[:, None]
        )
    expanded = gaps.take(gap_idx)
    updates = {
        "radius": radius[gap_idx],
        "block": boxes["child"].take(box_idx),
        "least": min_dist_sq[gap_idx, box_idx],
    }
    return pa.table(
        {name: updates.get(name, expanded[name]) for name in gaps.column_names}
    )


def _search_block(
    axes: Sequence[str], k: int, gaps: pa.Table, donors: pa.Table
) -> pa.Table:
    """Find each gap's k nearest donors in one block, limited to its search radius."""
    gaps, donors = gaps.sort_by("rank"), donors.sort_by("donor")
    gap_coords, donor_coords = (
        np.array([table[x].to_numpy() for x in axes]) for table in (gaps, donors)
    )
    radius = gaps["radius"].to_numpy()
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    with np.errstate(over="ignore", invalid="ignore"):
        if len(donors):
            tree = _DonorKdTree(donor_coords, max(k, _BOX_DONORS))
            for start in range(0, len(gaps), _GAPS_PER_BATCH):
                batch = slice(start, start + _GAPS_PER_BATCH)
                gap_idx, *nearest = tree.nearest(
                    gap_coords[:, batch], radius[batch], min(k, len(donors))
                )
                matches.append((start + gap_idx, *nearest))

    gap_idx, donor_idx, distances = map(np.concatenate, zip(*matches))
    fields = [
        donors[name].take(donor_idx).combine_chunks() for name in ("donor", "value")
    ]
    structs = pa.StructArray.from_arrays(
        [distances, *fields], ["distance_sq", "donor", "value"]
    )
    offsets = np.searchsorted(gap_idx, np.arange(len(gaps) + 1)).astype(np.int32)
    neighbours = pa.ListArray.from_arrays(offsets, structs)
    return gaps.drop_columns("radius").append_column("neighbours", neighbours)


class _DonorKdTree:
    """K-d tree over a block's donors (one per column), split at the median of the widest axis."""

    def __init__(self, donors: np.ndarray, leaf_size: int) -> None:
        self._donors = donors
        self._members = [np.arange(donors.shape[1])]
        coords = np.nan_to_num(donors)
        while len(self._members[0]) >= 2 * leaf_size:
            children = []
            for members in self._members:
                split_axis = np.ptp(coords[:, members[::16]], axis=1).argmax()
                mid = len(members) // 2
                children += np.split(
                    members[np.argpartition(coords[split_axis, members], mid)], [mid]
                )
            self._members = children
        leaves = [coords.take(members, axis=1) for members in self._members]
        self._low = np.column_stack([leaf.min(axis=1) for leaf in leaves])
        self._high = np.column_stack([leaf.max(axis=1) for leaf in leaves])
        offsets = (
            _mask_overflowing_offsets(leaf - low[:, None])
            for leaf, low in zip(leaves, self._low.T)
        )
        self._terms = [np.vstack([np.square(offset), offset]) for offset in offsets]

    def nearest(
        self, points: np.ndarray, radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return (point index, donor index, squared distance) of the k nearest within radius."""
        leaf_dist_sq = sum(
            np.square(
                np.fmax(np.maximum(low[:, None] - coord, coord - high[:, None]), 0)
            )
            for coord, low, high in zip(points, self._low, self._high)
        )
        closest_leaf = leaf_dist_sq.argmin(axis=0)
        seed_idx = np.zeros((len(radius), k), int)
        for leaf in np.unique(closest_leaf):
            query_idx = np.flatnonzero(closest_leaf == leaf)
            top_k = np.argpartition(
                self._at_least(points[:, query_idx], leaf), k - 1, axis=1
            )[:, :k]
            seed_idx[query_idx] = self._members[leaf][top_k]
        seed_bounds = _distances_sq(points[:, :, None], self._donors[:, seed_idx]).max(
            axis=1
        )
        bounds = np.minimum(seed_bounds, _add_rounding_tolerance(radius))

        cutoff = _add_rounding_tolerance(bounds)
        pairs = [np.zeros((2, 0), int)]
        for leaf in np.flatnonzero((leaf_dist_sq <= cutoff).any(axis=1)):
            query_idx = np.flatnonzero(leaf_dist_sq[leaf] <= cutoff)
            members = self._members[leaf]
            pruned = (
                self._at_least(points[:, query_idx], leaf) > cutoff[query_idx, None]
            )
            point_idx, member_idx = np.divmod(np.flatnonzero(~pruned), len(members))
            pairs.append([query_idx[point_idx], members[member_idx]])
        point_idx, donor_idx = np.hstack(pairs)
        distances_sq = _distances_sq(
            points.take(point_idx, axis=1), self._donors.take(donor_idx, axis=1)
        )
        idx = np.flatnonzero(distances_sq <= bounds[point_idx])
        idx = idx[np.lexsort((donor_idx[idx], distances_sq[idx], point_idx[idx]))]
        idx = idx[
            np.arange(len(idx)) - np.searchsorted(point_idx[idx], point_idx[idx]) < k
        ]
        return point_idx[idx], donor_idx[idx], distances_sq[idx]

    def _at_least(self, points: np.ndarray, leaf: int) -> np.ndarray:
        """Compute lower bounds on squared distances to a leaf's donors with a matrix product."""
        present = ~np.isnan(points)
        safety_factor = 1 - 1e-14 * len(points)
        offset = _mask_overflowing_offsets(
            np.where(present, points - self._low[:, [leaf]], 0)
        )
        result = np.vstack([safety_factor * present, -2 * offset]).T @ self._terms[leaf]
        result += safety_factor * np.square(offset).sum(axis=0)[:, None]
        return result


def _mask_overflowing_offsets(offsets: np.ndarray) -> np.ndarray:
    """Replace offsets whose square could overflow with NaN. A NaN bound never prunes a donor."""
    return np.where(np.abs(offsets) < 1e150, offsets, np.nan)


def _distances_sq(points: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Compute the rounded squared distance of each point-donor pair, ignoring NaN coordinates."""
    total = sum(np.fmax(np.square(a - b), 0) for a, b in zip(points, donors))
    return np.where(total < 2.0**53, total.round(DECIMALS), total)
