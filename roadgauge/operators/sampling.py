"""Deterministic hash-based sampling for masks, train/test splits and cross-validation folds.

Rows are selected by the MD5 hash of ``salt|seed|key`` (see :func:`ticket`). Samples are therefore
stable across task retries, row order and partitioning, and samples with different salts are
independent. ``keys`` must uniquely identify a row.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize

SEED = 42
MISSING_RATE = 0.4
TEST_SHARE = 0.2

Proportion = float | Fraction

_TICKET_DIGITS = 32
_DIGITS_PER_PASS = 2
# Buckets with at most this many hashes are collected to the driver in full.
_LISTED_TICKETS = 4096
# Search this many standard deviations around the expected cutoff, provided that the range holds at
# most _LISTS_AROUND_CUT_OFF * _LISTED_TICKETS hashes.
_DEVIATIONS = 4
_LISTS_AROUND_CUT_OFF = 24
# Target number of rows per window partition in a stratified split.
_ROWS_PER_SLICE = 20_000


def ticket(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return the row's sampling hash as 32 hexadecimal digits."""
    key_strings = [F.col(key).cast("string") for key in keys]
    return F.md5(F.concat_ws("|", F.lit(salt), F.lit(str(seed)), *key_strings))


def uniform(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Map the row's sampling hash to a uniform value in [0, 1)."""
    return (
        F.conv(F.substring(ticket(keys, salt, seed), 1, 8), 16, 10).cast("long") / 2**32
    )


def build_exact_sample_filter(
    rows: DataFrame, row_hash: Column, sample_size_fn: Callable[[int], int]
) -> Column:
    """Return a predicate matching the ``sample_size_fn(n)`` of the n rows with the lowest hashes.

    Avoids a global sort. Hashes are uniform, so one pass that collects those near the expected
    cutoff nearly always finds it. Otherwise each pass counts hashes by a longer prefix and narrows
    the search to the bucket containing the cutoff. Either way, a bounded number of rows is collected.
    """
    count = rows.count()
    num_needed = sample_size_fn(count)
    if num_needed == 0:
        return F.lit(False)
    hashes = rows.select(row_hash.alias("ticket"))
    if cutoff := _find_hash_cutoff(hashes, count, num_needed):
        return row_hash <= cutoff
    prefix_length = _DIGITS_PER_PASS
    buckets = _count_by_prefix(hashes, prefix_length)
    while True:
        for prefix, bucket_size in buckets:
            if num_needed <= bucket_size:
                break
            num_needed -= bucket_size
        if num_needed == bucket_size:
            return F.substring(row_hash, 1, prefix_length) <= prefix
        if prefix_length == _TICKET_DIGITS:
            raise ValueError(
                "an exact draw needs keys that identify a row, but some keys repeat"
            )
        hashes = hashes.filter(F.col("ticket").startswith(prefix))
        if bucket_size <= _LISTED_TICKETS:
            prefix_length = _TICKET_DIGITS
        else:
            hashes = materialize(hashes)
            prefix_length = prefix_length + _DIGITS_PER_PASS
        buckets = _count_by_prefix(hashes, prefix_length)


def masked_rows(
    rows: DataFrame,
    keys: Sequence[str],
    rate: Proportion = MISSING_RATE,
    seed: int = SEED,
) -> Column:
    """Return a predicate matching exactly ``floor(rate * n)`` of the n rows."""
    _validate_proportion(rate)
    return build_exact_sample_filter(
        rows, ticket(keys, "mask", seed), lambda n: math.floor(n * rate)
    )


def apply_mask(rows: DataFrame, column: str, is_masked: Column) -> DataFrame:
    """Add the ``masked`` flag and ``masked_volume``, a copy of ``column`` that is null if masked."""
    rows = rows.withColumn("masked", is_masked)
    return rows.withColumn("masked_volume", F.when(~F.col("masked"), F.col(column)))


def mask_exact(
    rows: DataFrame,
    column: str,
    keys: Sequence[str],
    rate: Proportion = MISSING_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Simulate sensor failure in exactly ``floor(rate * n)`` rows, whether already null or not."""
    return apply_mask(rows, column, masked_rows(rows, keys, rate, seed))


def mask_bernoulli(
    rows: DataFrame,
    column: str,
    keys: Sequence[str],
    rate: Proportion = MISSING_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Simulate sensor failure in each row with probability ``rate``, without a shuffle."""
    _validate_proportion(rate)
    return apply_mask(rows, column, uniform(keys, "mask", seed) < float(rate))


def split_train_test(
    rows: DataFrame,
    keys: Sequence[str],
    test_fraction: Proportion = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(test_fraction * n)`` rows, else ``train``."""
    _validate_proportion(test_fraction)
    row_hash = ticket(keys, "split", seed)
    is_test = build_exact_sample_filter(
        rows, row_hash, lambda n: math.ceil(n * test_fraction)
    )
    return rows.withColumn("split", _split_label(is_test))


def split_within_groups(
    rows: DataFrame,
    group: str,
    keys: Sequence[str],
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
    rows_per_bucket: int = _ROWS_PER_SLICE,
) -> DataFrame:
    """Add a stratified ``split``: ``test`` for exactly ``ceil(test_fraction * m)`` of a group's m rows.

    Each group is divided into hash buckets of bounded size, and rows are ranked within their bucket.
    """
    _validate_proportion(test_fraction)
    group_sizes = materialize(rows.groupBy(group).agg(F.count("*").alias("_size")))
    bucket_id = F.floor(
        uniform(keys, "split", seed) * F.ceil(F.col("_size") / rows_per_bucket)
    )
    bucketed = lookup_join(rows, group_sizes, [group], keys).withColumn(
        "_slice", bucket_id
    )

    cumulative_count = F.sum("count").over(Window.partitionBy(group).orderBy("_slice"))
    remaining_quota = (
        F.ceil(F.col("_size") * test_fraction) - cumulative_count + F.col("count")
    )
    bucket_counts = bucketed.groupBy(group, "_size", "_slice").count()
    quotas = materialize(
        bucket_counts.select(group, "_slice", remaining_quota.alias("_quota"))
    )

    window = Window.partitionBy(group, "_slice").orderBy(ticket(keys, "split", seed))
    return (
        bucketed.join(quotas, [group, "_slice"])
        .withColumn(
            "split", _split_label(F.row_number().over(window) <= F.col("_quota"))
        )
        .select(*rows.columns, "split")
    )


def assign_fold(keys: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Return the row's zero-based cross-validation fold. Folds are roughly equal in size."""
    return F.floor(uniform(keys, "fold", seed) * num_folds).cast("int")


def is_train() -> Column:
    """Return a predicate matching the rows in the training split."""
    return F.col("split") == "train"


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def _find_hash_cutoff(hashes: DataFrame, count: int, num_needed: int) -> str | None:
    """Return the inclusive cutoff for exactly ``num_needed`` hashes, if near its expected value."""
    margin = _DEVIATIONS * (math.isqrt(num_needed * (count - num_needed) // count) + 2)
    if 2 * margin > _LISTS_AROUND_CUT_OFF * _LISTED_TICKETS:
        return None
    low, high = (
        f"{(16**_TICKET_DIGITS - 1) * rank // count:0{_TICKET_DIGITS}x}"
        for rank in (max(num_needed - margin, 0), min(num_needed + margin, count))
    )
    clamped = F.least(F.greatest("ticket", F.lit(low)), F.lit(high))
    for cutoff, bucket_size in sorted(hashes.groupBy(clamped).count().collect()):
        num_needed -= bucket_size
        if num_needed == 0 and cutoff < high:
            return cutoff
    return None


def _count_by_prefix(hashes: DataFrame, prefix_length: int) -> list[tuple[str, int]]:
    return sorted(
        map(
            tuple,
            hashes.groupBy(F.substring("ticket", 1, prefix_length)).count().collect(),
        )
    )


def _validate_proportion(share: Proportion) -> None:
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
