"""Many-to-one joins that handle key skew by broadcasting or salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from roadgauge.session import get_shuffle_partitions

# Maximum in-memory size of a broadcast table, as a multiple of the session's broadcast threshold.
MAX_EXPANSION_FACTOR = 8
# Join keys are counted in hash buckets, which bounds the aggregation at any key cardinality.
KEY_BUCKETS = 1 << 16
# Hot buckets are split so that this many salts fill an average shuffle partition. Each salt still
# covers far more rows than an average bucket, so only heavily skewed keys are salted.
SALTS_PER_PARTITION = 4
MAX_SALTS = KEY_BUCKETS // 8
# A stream's hot keys are not known in advance, so every key gets this many salts.
STREAMING_SALTS = 16


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    Its stored size must be within ``spark.sql.autoBroadcastJoinThreshold``. Parquet compression
    ratios can reach 1000x, so the uncompressed size is checked as well.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    stored_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        stored_bytes <= threshold
        and estimate_memory_bytes(df) <= MAX_EXPANSION_FACTOR * threshold
    )


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size by scanning its variable-length columns."""
    row_bytes = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Left- or inner-join ``fact_df`` to a lookup table with at most one row per join key.

    The lookup table is broadcast if it is small enough. Otherwise fact rows are counted by join
    key, hot keys are salted with a hash of ``salt_by`` (columns that identify a fact row), and only
    the lookup rows for those keys are replicated per salt. Lookup columns replace fact columns of
    the same name. ``fact_df`` may be a streaming DataFrame.
    """
    on = list(on)
    fact_df = fact_df.drop(*[name for name in lookup_df.columns if name not in on])
    if can_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), on, how)

    num_salts = _compute_salt_counts(fact_df, on)
    if num_salts is None:
        return fact_df.join(lookup_df.hint("merge"), on, how)
    # Hashes depend on the data type, so cast the join keys to hash identically on both sides.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(fact_df.schema[key].dataType) for key in on}
    )
    salted = fact_df.withColumn("_salt", F.pmod(F.hash(*salt_by), num_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _compute_salt_counts(fact_df: DataFrame, on: Sequence[str]) -> Column | None:
    """Return each key's salt count, proportional to its row count, or None if no key is hot."""
    if fact_df.isStreaming:
        return F.lit(STREAMING_SALTS)
    bucket = F.pmod(F.xxhash64(*on), F.lit(KEY_BUCKETS))
    total_salts = min(
        SALTS_PER_PARTITION * get_shuffle_partitions(fact_df.sparkSession), MAX_SALTS
    )
    # The rollup's grand total sorts first. Fewer than total_salts / 2 buckets can be hot.
    top_buckets = (
        fact_df.select(bucket.alias("bucket"))
        .rollup("bucket")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("bucket"))
        .take(1 + total_salts // 2)
    )
    if not top_buckets:
        return None
    rows_per_salt = max(top_buckets[0]["count"] / total_salts, 1)
    hot_buckets = {
        bucket_id: math.ceil(n / rows_per_salt)
        for bucket_id, n in top_buckets[1:]
        if n > 2 * rows_per_salt
    }
    if not hot_buckets:
        return None
    salt_map = F.expr(
        f"map({', '.join(f'{bucket_id}L, {salts}' for bucket_id, salts in hot_buckets.items())})"
    )
    return F.coalesce(F.try_element_at(salt_map, bucket), F.lit(1))
