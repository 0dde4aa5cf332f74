"""Stratified sharding that preserves the table's source distribution by proportional interleaving.

Rows within each source are shuffled by a seeded hash and ranked. Row ``r`` of ``n`` gets the
fractional rank ``r / n``. Sorting by that rank spreads every source evenly, so any contiguous range
contains the sources in their overall proportions. Shards are equal-sized ranges of that order.

To avoid skew, both rankings first count the rows in narrow buckets and then number each bucket
independently, so even a dominant source is distributed across all tasks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.functions.columns import long_array
from roadgauge.operators.joins import lookup_join
from roadgauge.session import get_shuffle_partitions
from roadgauge.sources.scratch import materialize
from roadgauge.sources.tables import write_table

RANGES_PER_PARTITION = 8
MAX_RANGES = 1 << 18


def interleave_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 42,
) -> DataFrame:
    """Add each row's ``shard`` (0 to ``num_shards - 1``) and its consecutive ``slot`` within it.

    Shard row counts differ by at most one; with fewer rows than shards, some are empty. The shuffle
    order depends only on ``key_cols`` and the seed, never on the input partitioning. Null is
    treated as its own source. Rows with the same source and key get distinct, adjacent ranks. Long
    texts are only hashed and shuffled.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    target_buckets = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    bucket_bits = (target_buckets - 1).bit_length()
    hashed = df.select(
        F.struct("*").alias("row"),
        F.to_json(F.array(source_col)).alias("source"),
        F.xxhash64(F.lit(seed), *key_cols).alias("draw"),
    )
    ranked = _with_fractional_rank(hashed, bucket_bits, seed)
    ranked = ranked.withColumn(
        "band", F.floor(F.col("fraction") * (1 << bucket_bits)).cast("int")
    )

    band_sizes = dict(ranked.groupBy("band").count().collect())
    *band_offsets, total_rows = accumulate(
        (band_sizes.get(band, 0) for band in range((1 << bucket_bits) + 1)), initial=0
    )
    rank_in_band = (
        F.row_number().over(Window.partitionBy("band").orderBy("fraction", "source"))
        - 1
    )
    sharded = (
        ranked.withColumn(
            "place", long_array(band_offsets)[F.col("band")] + rank_in_band
        )
        .withColumn("shard", F.expr(f"place * {num_shards} div {max(total_rows, 1)}"))
        .withColumn(
            "slot",
            F.expr(
                f"place - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
            ),
        )
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.col("shard").cast("int"),
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the table partitioned by shard, with files sorted by slot, and return the stored table.

    The output of ``interleave_shards`` is already clustered by shard, so no extra shuffle is needed.
    """
    return write_table(
        sharded.sortWithinPartitions("shard", "slot"), path, partition_by="shard"
    )


def _with_fractional_rank(hashed: DataFrame, bucket_bits: int, seed: int) -> DataFrame:
    """Add ``fraction``: each row's rank by ``draw`` within its source, divided by the source size."""
    hashed = hashed.withColumn("range", F.shiftright("draw", 64 - bucket_bits))
    source_window = Window.partitionBy("source")
    counts = hashed.groupBy("source", "range").count()
    offsets = counts.select(
        "source",
        "range",
        (F.sum("count").over(source_window.orderBy("range")) - F.col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(source_window).alias("size"),
    )
    rank_in_range = (
        F.row_number().over(Window.partitionBy("source", "range").orderBy("draw")) - 1
    )
    # Add per-source jitter. Otherwise all small sources would land in the same few shards.
    jitter = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 32)) / (1 << 32)
    joined = lookup_join(
        hashed, materialize(offsets), ["source", "range"], ["draw"], "inner"
    )
    return joined.withColumn(
        "fraction", (F.col("earlier") + rank_in_range + jitter) / F.col("size")
    )
