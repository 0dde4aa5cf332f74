"""Exact k-nearest-neighbour search over integer features, without a cross join.

Rows with identical features form a *cell*. Each cell keeps only its first k donors and is queried
only once, so the cost scales with the number of cells rather than the number of rows.

One feature, the *axis* (the location code), grows with the data, while the others are bounded by
the calendar. The axis values that have donors, called *sites*, are ranked and range-partitioned
into *tiles*. The first pass searches a cell's own tile, which overlaps adjacent tiles by a few
ranks. The resulting distances bound how many ranks away a nearer donor could be. The few cells that
need a wider search are sent to every tile within that radius in a second and final pass.

:class:`RowIndex` shuffles the full rows to the tiles and imputes them there. Only the rows of
skewed (``crowded``) sites are deduplicated to cells first and joined to their estimates afterwards.

:func:`find_approximate_donors` is the cheaper, approximate variant. It needs no ranking and usually
takes one pass.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from roadgauge.operators.encoding import all_not_null
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.lattice import find_adjacent_donors
from roadgauge.operators.ordering import add_exclusive_prefix_sum
from roadgauge.session import estimate_num_partitions, get_shuffle_partitions
from roadgauge.sources.scratch import materialize

NEIGHBOURS = 5

SITES_PER_TILE = 16
SILENT_SITES_PER_PARTY = 32
FIRST_REACH = 3
NEAR_REACH = 2
# Sites with more rows are treated as skewed, which bounds the number of rows per tile.
ROWS_PER_SITE = 20_000
# Within a task: cells per query batch, and donors compared first to get a distance upper bound.
_CELLS_PER_BATCH = 64
_TRIAL_DONORS = 128
_LARGEST_EXACT_FACTOR = 1 << 23
# Salts (``party``) wrap at this modulus, so those that differ by a multiple of it share a group.
_PARTIES_PER_TILE = 1 << 30
# Types that round-trip through Arrow unchanged, and column names reserved for the search.
_PLAIN_TYPES = {
    "boolean",
    "int",
    "bigint",
    "float",
    "double",
    "string",
    "date",
    "timestamp_ntz",
}
_WORKING_COLUMNS = set(
    "site_rank crowded reach tile party farthest_sq donor_distance".split()
)


class DonorIndex:
    """Index of a table's observed values for finding the k nearest donors of any cell.

    Distance is Euclidean over ``features``, and ties are broken by ascending ``keys``.
    Rows with a null feature are excluded.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        keys: Sequence[str],
        k: int = NEIGHBOURS,
        axis: str = "location_code",
    ) -> None:
        if k < 1:
            raise ValueError(f"at least one neighbour is needed, not {k}")
        if axis not in features:
            raise ValueError(f"the axis {axis} must be one of the features")
        self._axis = axis
        self._others = [name for name in features if name != axis]
        self._features = [axis, *self._others]
        self._keys = list(keys)
        self._k = k
        self._arrange(rows, target)

    def nearest(
        self,
        cells: DataFrame | None = None,
        summary: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the features of each distinct cell with its ``neighbours``, nearest first.

        A neighbour is a struct of ``distance_sq``, the donor's keys and its ``value``. ``cells``
        may use any axis value of the indexed table, and defaults to that table's cells with a
        null target. ``summary`` maps column names to expressions over ``neighbours``. These
        columns are returned instead, which avoids materializing the arrays.
        """
        summary = dict(summary or {"neighbours": F.col("neighbours")})
        if cells is None:
            cells, donors = self._gaps, self._donors
        else:
            cells = cells.select(*self._features).dropna().distinct()
            donors = self._donors_around(cells, FIRST_REACH)
        queries = cells.join(self._ranks, self._axis).withColumn(
            "reach", F.lit(FIRST_REACH)
        )
        kth_distance = {"farthest_sq": F.get("neighbours", self._k - 1)["distance_sq"]}
        matches = self._search_at_home(queries, donors).withColumns(
            kth_distance | summary
        )
        first_pass = materialize(
            matches.select(*self._features, "site_rank", *kth_distance, *summary)
        )

        is_resolved = _is_search_complete()
        columns = [*self._features, *summary]
        result = first_pass.filter(is_resolved).select(columns)
        unresolved = first_pass.filter(~is_resolved)
        if not unresolved.isEmpty():
            second_pass = self._search_further(unresolved)
            result = result.unionByName(
                second_pass.withColumns(summary).select(columns)
            )
        return result

    def _arrange(self, rows: DataFrame, target: str) -> None:
        cells = materialize(_cells(rows, self._features, target, self._keys, self._k))
        self._rank_sites(cells)
        self._donors = cells.filter("value is not null").join(self._ranks, self._axis)
        self._gaps = cells.filter("value is null").select(*self._features)

    def _rank_sites(self, rows: DataFrame) -> None:
        axis = self._axis
        is_observed = F.col("value").isNotNull()
        min_exprs = [
            F.min(F.when(is_observed, F.col(n))).alias(f"min_{n}") for n in self._others
        ]
        max_exprs = [
            F.max(F.when(is_observed, F.col(n))).alias(f"max_{n}") for n in self._others
        ]
        site_exprs = F.bool_or(is_observed).alias("donates"), F.count("*").alias(
            "site_rows"
        )
        sites = rows.groupBy(axis).agg(*site_exprs, *min_exprs, *max_exprs)
        self._sites = add_exclusive_prefix_sum(
            sites, [axis], F.col("donates"), "site_rank"
        )
        size_exprs = (
            F.max("site_rank"),
            F.zeroifnull(F.sum("site_rows")),
            F.max("site_rows"),
        )
        extent_exprs = [
            F.array(F.min(f"min_{n}"), F.max(f"max_{n}")) for n in self._others
        ]
        stats = self._sites.agg(*size_exprs, *extent_exprs).first()
        self._last_rank, self._size, self._largest_site, *self._extents = stats
        self._ranks = self._sites.select(axis, "site_rank")

    def _donors_around(self, cells: DataFrame, margin: int) -> DataFrame:
        """Filter donors to the cells' padded bounding box, which is small for one streamed hour."""
        bound_exprs = [F.array(F.min(name), F.max(name)) for name in self._others]
        count, *bounds = cells.agg(F.count("*"), *bound_exprs).first()
        donors = self._donors
        for name, (low, high) in zip(self._others, bounds if count else []):
            donors = donors.filter(F.col(name).between(low - margin, high + margin))
        return donors

    def _needed_reach(self, farthest_sq: Column) -> Column:
        """Return the search radius, in site ranks, that must contain the k nearest donors.

        A site j ranks away is at least j away on the axis, so the k-th distance found bounds j.
        Also, the next k sites on one side hold k donors that are nearer than any j ranks away once
        j^2 - k^2 exceeds the largest difference the other features can contribute. This second
        bound applies even if too few donors were found, and limits the search across long ranges
        of axis values without donors.
        """
        min_distance_sq = max_distance_sq = F.lit(0.0)
        for name, (low, high) in zip(self._others, self._extents):
            value = F.col(name).cast("double")
            min_distance_sq += (
                F.greatest(F.lit(low) - value, value - F.lit(high), F.lit(0.0)) ** 2
            )
            max_distance_sq += (
                F.greatest(value - F.lit(low), F.lit(high) - value, F.lit(0.0)) ** 2
            )
        radius_sq = F.least(farthest_sq, max_distance_sq + self._k**2) - min_distance_sq
        return F.floor(F.sqrt(F.greatest(radius_sq, F.lit(0.0))))

    def _search_at_home(self, queries: DataFrame, donors: DataFrame) -> DataFrame:
        """Run the first pass: search within ``FIRST_REACH`` ranks of each query, in one task."""
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        tiled_queries, donors = self._send_home(
            queries, queries, donors, num_partitions
        )
        return _search_tiles(
            tiled_queries, donors, ["party"], self._features, self._keys, self._k
        )

    def _send_home(
        self,
        queries: DataFrame,
        sites: DataFrame,
        donors: DataFrame,
        num_partitions: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition queries and donors by ``party``. ``sites`` must cover the queries' sites.

        The key packs the tile and the salt into one integer, which sorts faster than two columns.
        """
        rank = F.col("site_rank")
        tile = F.floor(rank / SITES_PER_TILE)
        salted_key = tile * _PARTIES_PER_TILE + F.pmod(
            self._party(), F.lit(_PARTIES_PER_TILE)
        )
        tile_keys = materialize(
            sites.select(tile.alias("tile"), salted_key.alias("party")).distinct()
        )
        tile_bounds = [
            F.floor((rank + offset) / SITES_PER_TILE)
            for offset in (-FIRST_REACH, FIRST_REACH)
        ]
        donors = donors.withColumn("tile", F.explode(F.sequence(*tile_bounds))).join(
            tile_keys, "tile"
        )
        queries = queries.withColumn("party", salted_key)
        donors = donors.drop("tile")
        # The search is expensive for its input size, so Spark must not coalesce these partitions.
        return queries.repartition(num_partitions, "party"), donors.repartition(
            num_partitions, "party"
        )

    def _search_further(self, unresolved: DataFrame) -> DataFrame:
        """Run the second pass, deriving each cell's radius from its first-pass ``farthest_sq``."""
        radius = F.greatest(
            self._needed_reach(F.col("farthest_sq")), F.lit(FIRST_REACH)
        )
        return self._search(unresolved.withColumn("reach", radius), self._donors)

    def _party(self) -> Column:
        """Return a salt that splits long ranges of axis values without donors.

        Such a range shares one rank and would skew a single task. The tile's donors are replicated
        for each salt.
        """
        return F.floor(
            (F.col(self._axis) - F.col("site_rank")) / SILENT_SITES_PER_PARTY
        )

    def _search(self, queries: DataFrame, donors: DataFrame) -> DataFrame:
        """Find each query's nearest donors among the sites within ``reach`` ranks of its own."""
        rank, radius = F.col("site_rank"), F.col("reach")
        first_tile = F.floor(F.greatest(rank - radius, F.lit(0)) / SITES_PER_TILE)
        last_tile = F.floor(
            F.least(rank + radius, F.lit(self._last_rank)) / SITES_PER_TILE
        )
        tiles = F.explode(F.sequence(first_tile, last_tile)).alias("tile")
        tiled_queries = queries.select(
            *self._features, rank, radius, self._party().alias("party"), tiles
        )
        tile_keys = materialize(tiled_queries.select("tile", "party").distinct())
        donors = donors.withColumn("tile", F.floor(rank / SITES_PER_TILE)).join(
            tile_keys, "tile"
        )

        tile_matches = _search_tiles(
            tiled_queries,
            donors,
            ["tile", "party"],
            self._features,
            self._keys,
            self._k,
        )
        top_k = F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, self._k
        )
        return tile_matches.groupBy(*self._features, rank).agg(
            top_k.alias("neighbours")
        )


class RowIndex(DonorIndex):
    """Index for imputing a table's own nulls. Reads the input rather than a materialized copy."""

    @staticmethod
    def can_carry(rows: DataFrame) -> bool:
        """Return whether every column can pass through the Arrow tile search unchanged."""
        return all(
            dtype in _PLAIN_TYPES
            and name.isidentifier()
            and name.lower() not in _WORKING_COLUMNS
            for name, dtype in rows.dtypes
        )

    def filled_rows(self, fill_exprs: Mapping[str, Column]) -> DataFrame:
        """Impute and return the rows that have all features but a null target.

        Adds ``filled_volume`` and ``donor_distance``. ``fill_exprs`` computes both from
        ``neighbours`` for rows that cannot be imputed from their own tile.
        """
        features = self._features
        keys = self._keys
        k = self._k
        base_cols = [name for name in self._columns if name not in fill_exprs]
        passthrough_cols = [*base_cols, "site_rank", "crowded"]
        queries = self._probes.select(passthrough_cols)
        num_partitions = estimate_num_partitions(queries.sparkSession, self._size)
        tiled_queries, donors = self._send_home(
            queries, self._ranks, self._donors, num_partitions
        )

        def impute_group(rows: pa.Table, donors: pa.Table) -> pa.Table:
            passthrough = {name: rows[name] for name in passthrough_cols}
            return pa.table(passthrough | _impute_tile(features, keys, k, rows, donors))

        schema_df = queries.withColumns(
            dict.fromkeys([*fill_exprs, "farthest_sq"], F.lit(0.0))
        )
        first_pass = materialize(
            tiled_queries.withColumn("reach", F.lit(FIRST_REACH))
            .groupBy("party")
            .cogroup(donors.toDF(*donors.columns).groupBy("party"))
            .applyInArrow(
                impute_group,
                ", ".join(f"`{name}` {dtype}" for name, dtype in schema_df.dtypes),
            )
        )
        is_done = _is_search_complete() & ~F.col("crowded")
        imputed = first_pass.filter(is_done).select(*base_cols, *fill_exprs)
        pending = materialize(first_pass.filter(~is_done))
        num_pending, num_unresolved = pending.agg(
            F.count("*"), F.count_if(~_is_search_complete())
        ).first()
        if not num_pending:
            return imputed

        estimates = pending.filter(_is_search_complete()).select(*features, *fill_exprs)
        if num_unresolved:
            cells = pending.filter(~_is_search_complete()).select(
                *features, "site_rank", "farthest_sq"
            )
            second_pass = self._search_further(cells.distinct()).withColumns(fill_exprs)
            estimates = estimates.union(second_pass.select(estimates.columns))
        unfilled = (
            pending.filter("not crowded")
            .select(base_cols)
            .union(self._crowds.select(base_cols))
        )
        return imputed.unionByName(
            lookup_join(unfilled, materialize(estimates), features, keys)
        )

    def _arrange(self, rows: DataFrame, target: str) -> None:
        axis = self._axis
        features = self._features
        keys = self._keys
        self._columns = rows.columns
        self._rank_sites(_select_search_columns(rows, features, target, keys))
        is_skewed = (F.col("site_rows") > ROWS_PER_SITE).alias("crowded")
        sites = self._sites.select(axis, "site_rank", is_skewed)
        rows = lookup_join(
            rows.filter(all_not_null(features)), sites, [axis], keys, "inner"
        )
        regular_rows = rows.filter("not crowded")
        skewed_rows = rows.filter("crowded")
        observed_rows = regular_rows.filter(F.isnotnull(target))
        self._donors = _select_search_columns(
            observed_rows, features, target, [*keys, "site_rank"]
        )
        self._probes, self._crowds = regular_rows.filter(
            F.isnull(target)
        ), skewed_rows.limit(0)
        if (self._largest_site or 0) > ROWS_PER_SITE:
            skewed_rows = materialize(skewed_rows)
            cells = materialize(
                _cells(skewed_rows, features, target, keys, self._k).join(sites, axis)
            )
            donors = cells.filter("value is not null").drop("crowded")
            queries = cells.filter("value is null").drop("value")
            self._donors = self._donors.unionByName(donors)
            self._probes = self._probes.unionByName(queries, allowMissingColumns=True)
            self._crowds = skewed_rows.filter(F.isnull(target))
        self._gaps = self._probes.select(features).distinct()


def find_approximate_donors(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str],
    slack: float,
    k: int = NEIGHBOURS,
    axis: str = "location_code",
) -> DataFrame:
    """Like :meth:`DonorIndex.nearest`, but a donor may be ``slack`` times as far as the exact one.

    Each cell searches only the axis values within ``NEAR_REACH`` of its own. This gives a lower
    bound on the distance to every other donor, which guarantees the approximation ratio for nearly
    all cells. The exact index is built only as a fallback for any remaining cells.
    """
    if slack < 1:
        raise ValueError(f"slack must be at least 1, not {slack}")
    features = [axis, *[name for name in features if name != axis]]
    site = F.col(axis).cast("long")
    cells = materialize(_cells(rows, features, target, keys, k)).withColumn(
        "site_rank", site
    )
    tiles = [
        F.floor((site + offset) / SITES_PER_TILE)
        for offset in (-NEAR_REACH, 0, NEAR_REACH)
    ]
    queries = cells.filter("value is null").withColumns(
        {"tile": tiles[1], "reach": F.lit(NEAR_REACH)}
    )
    donors = cells.filter("value is not null").withColumn(
        "tile", F.explode(F.sequence(*tiles[::2]))
    )
    matches = materialize(
        _search_tiles(queries, donors, ["tile"], features, keys, k).drop("site_rank")
    )

    farthest_sq = F.get("neighbours", k - 1)["distance_sq"]
    is_within_bound = F.coalesce(
        farthest_sq <= (slack * (NEAR_REACH + 1)) ** 2, F.lit(False)
    )
    if matches.filter(~is_within_bound).isEmpty():
        return matches
    exact_index = DonorIndex(cells.drop("site_rank"), features, "value", keys, k, axis)
    return matches.filter(is_within_bound).unionByName(
        exact_index.nearest(matches.filter(~is_within_bound))
    )


def _is_search_complete() -> Column:
    """Test whether the first pass is exact: unseen donors are at least ``FIRST_REACH + 1`` away."""
    return F.coalesce(F.col("farthest_sq") < (FIRST_REACH + 1) ** 2, F.lit(False))


def _select_search_columns(
    rows: DataFrame, features: Sequence[str], target: str, keys: Sequence[str]
) -> DataFrame:
    """Select the features, keys and target (as ``value``) of rows with no null features."""
    for name in features:
        if not isinstance(rows.schema[name].dataType, IntegralType):
            raise TypeError(
                f"{name} is not a whole number; search it with blocks.BlockSearch"
            )
    value = F.col(target).cast("double").alias("value")
    return rows.filter(all_not_null(features)).select(
        *dict.fromkeys([*features, *keys]), value
    )


def _cells(
    rows: DataFrame, features: Sequence[str], target: str, keys: Sequence[str], k: int
) -> DataFrame:
    """Deduplicate each cell to its first k donors and at most one row with a null ``value``."""
    is_observed = F.col("value").isNotNull()
    row_number = F.row_number().over(
        Window.partitionBy(*features, is_observed).orderBy(*keys)
    )
    return (
        _select_search_columns(rows, features, target, keys)
        .withColumn("place", row_number)
        .filter((F.col("place") <= k) & (is_observed | (F.col("place") == 1)))
        .drop("place")
    )


def _search_tiles(
    cells: DataFrame,
    donors: DataFrame,
    tile: Sequence[str],
    features: Sequence[str],
    keys: Sequence[str],
    k: int,
) -> DataFrame:
    neighbour = F.struct(F.lit(0.0).alias("distance_sq"), *keys, "value")
    schema_df = donors.select(
        *features, "site_rank", F.array(neighbour).alias("neighbours")
    )
    search = partial(_search_tile, features, keys, k)
    return (
        cells.groupBy(*tile)
        .cogroup(donors.toDF(*donors.columns).groupBy(*tile))
        .applyInArrow(
            lambda left, right: search(left, right), schema_df.schema.simpleString()
        )
    )


def _search_tile(
    features: Sequence[str],
    keys: Sequence[str],
    k: int,
    cells: pa.Table,
    donors: pa.Table,
) -> pa.Table:
    """Return each query cell with its k nearest donors within one tile."""
    donors = donors.sort_by([(name, "ascending") for name in keys])
    indices, distances = _find_nearest_in_tile(features, k, cells, donors)
    is_found = np.isfinite(distances)
    matches = donors.select([*keys, "value"]).take(indices[is_found])
    matches = matches.add_column(0, "distance_sq", pa.array(distances[is_found]))
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in matches.columns], matches.column_names
    )
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(is_found.sum(axis=1))]), pa.int32()
    )
    neighbours = pa.ListArray.from_arrays(offsets, structs)
    return cells.select([*features, "site_rank"]).append_column(
        "neighbours", neighbours
    )


def _impute_tile(
    features: Sequence[str],
    keys: Sequence[str],
    k: int,
    rows: pa.Table,
    donors: pa.Table,
) -> dict[str, pa.Array]:
    """Impute rows from the tile's donors, summing as in ``imputation.inverse_distance_estimate``."""
    donors = donors.sort_by([(name, "ascending") for name in keys])
    indices, distances = _find_nearest_in_tile(features, k, rows, donors)
    values = np.append(donors["value"].to_numpy(), 0.0)[
        np.where(np.isinf(distances), -1, indices)
    ]
    nearest_sq = distances[:, 0]
    farthest_sq = distances[:, -1]
    with np.errstate(all="ignore"):
        weights = np.where(
            nearest_sq[:, None] == 0, distances == 0, 1 / np.sqrt(distances)
        )
        estimates = sum((weights * values).T) / sum(weights.T)
    return {
        "filled_volume": pa.array(estimates, mask=np.isinf(nearest_sq)),
        "donor_distance": pa.array(np.sqrt(nearest_sq), mask=np.isinf(nearest_sq)),
        "farthest_sq": pa.array(farthest_sq, mask=np.isinf(farthest_sq)),
    }


def _find_nearest_in_tile(
    features: Sequence[str], k: int, cells: pa.Table, donors: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each cell's k nearest donors.

    Distances are padded with infinity if there are fewer than k donors.
    """
    points, donor_points = (
        np.array([table[name].to_numpy() for name in features], float).T
        for table in (cells, donors)
    )
    rank = cells["site_rank"].to_numpy()
    radius = cells["reach"].to_numpy()
    donor_rank = donors["site_rank"].to_numpy()
    is_resolved, indices, distances = find_adjacent_donors(points, donor_points, k)
    unresolved = np.flatnonzero(~is_resolved)
    unresolved = unresolved[np.lexsort(points[unresolved].T[::-1])]
    distances[unresolved] = np.inf

    for site in np.unique(points[unresolved, 0]):
        site_idx = unresolved[points[unresolved, 0] == site]
        candidate_idx = np.flatnonzero(
            np.abs(donor_rank - rank[site_idx[0]]) <= radius[site_idx].max()
        )
        if len(candidate_idx) == 0:
            continue
        count = min(k, len(candidate_idx))
        # Centre on the site to keep coordinates small however large the location codes are.
        origin = np.floor(np.median(points[site_idx], axis=0))
        candidates = donor_points.T.take(candidate_idx, axis=1) - origin[:, None]
        for start in range(0, len(site_idx), _CELLS_PER_BATCH):
            batch = site_idx[start : start + _CELLS_PER_BATCH]
            nearest_idx, distance_sq = _find_nearest_in_batch(
                points[batch] - origin, candidates, count
            )
            indices[batch, :count] = candidate_idx[nearest_idx].reshape(-1, count)
            distances[batch, :count] = distance_sq.reshape(-1, count)
    return indices, distances


def _find_nearest_in_batch(
    points: np.ndarray, donors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and squared distances of the k nearest donors (columns) of each point (row).

    The donors closest to the batch's bounding box give each point an upper bound on its k-th
    distance. Donors further from the box than the largest bound are pruned.
    """
    low = points.min(axis=0)[:, None]
    high = points.max(axis=0)[:, None]
    box_offsets = donors - np.clip(donors, low, high)
    box_distance_sq = np.einsum("ij,ij->j", box_offsets, box_offsets)

    num_initial = min(max(k, _TRIAL_DONORS), len(box_distance_sq))
    initial_idx = np.argpartition(box_distance_sq, num_initial - 1)[:num_initial]
    upper_bound = np.partition(
        _distances_sq(points, donors[:, initial_idx]), k - 1, axis=1
    )[:, k - 1]
    # Allow for floating-point error: very large distances may round differently when recomputed.
    upper_bound *= 1 + 1e-12

    candidate_idx = np.flatnonzero(box_distance_sq <= upper_bound.max())
    distance_sq = _distances_sq(points, donors[:, candidate_idx])
    point_idx, donor_idx = np.divmod(
        np.flatnonzero(distance_sq <= upper_bound[:, None]), len(candidate_idx)
    )
    distance_sq = distance_sq[point_idx, donor_idx]
    order = np.lexsort((distance_sq, point_idx))
    starts = np.searchsorted(point_idx, np.arange(len(points)))
    top_k = order[(starts[:, None] + np.arange(k)).ravel()]
    return candidate_idx[donor_idx[top_k]], distance_sq[top_k]


def _distances_sq(points: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Compute squared distances by matrix product, unless an outlier would cause precision loss."""
    if np.abs(points).max() > _LARGEST_EXACT_FACTOR:
        return np.square(points[:, :, None] - donors).sum(axis=1)
    result = (-2 * points) @ donors
    result += np.einsum("ij,ij->j", donors, donors)
    result += np.einsum("ij,ij->i", points, points)[:, None]
    return result
