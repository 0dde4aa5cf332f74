"""Exact prefix filtering for the Jaccard similarity of shingle sets (Xiao et al., WWW 2008).

Each set is ordered by ascending shingle frequency. The overlap of two sets is bounded by what remains
of either from their first common shingle on, so that shingle must appear early in both, and its
position bounds the size of the other set. Pages that share a template differ in their rare shingles.
Their first common shingle appears too late, so they are never compared, however many there are.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.llm.arrays import build_list_array, split_batches
from roadgauge.llm.frames import ROW_KEY
from roadgauge.llm.minhash import Shingles
from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize


def build_prefix_buckets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per text and candidate ``bucket``, with the text's ``ROW_KEY`` and ``bytes``.

    Any two texts that meet the threshold share a bucket, unless they have the same ``party``
    value, which marks them as already connected.
    """
    shingle_sets = _build_shingle_sets(texts, shingle_words)
    exploded = shingle_sets.selectExpr(
        "set", "size(shingles) as size", "explode(shingles) as bucket"
    )
    shared_shingles = materialize(
        exploded.groupBy("bucket").count().filter("count > 1")
    )

    numerator, denominator = threshold.as_integer_ratio()
    frequency_desc_window = Window.partitionBy("set").orderBy(
        F.desc("count"), F.desc("bucket")
    )
    prefixes = materialize(
        lookup_join(exploded, shared_shingles, ["bucket"], ["set"], "inner")
        .withColumn("rest", F.row_number().over(frequency_desc_window).cast("long"))
        .filter(f"rest * {denominator} >= size * {numerator}L")
        .selectExpr(
            "set",
            "bucket",
            "size",
            f"rest * {denominator + numerator} div {numerator} - size as limit",
        )
        .join(shingle_sets.drop("shingles"), "set")
    )
    buckets = prefixes.groupBy("bucket").agg(
        F.min("size").alias("least_size"),
        F.max("limit").alias("greatest_limit"),
        (F.min("party") < F.max("party")).alias("mixed"),
    )
    buckets = materialize(buckets.filter("mixed and least_size <= greatest_limit"))
    entries = lookup_join(prefixes, buckets, ["bucket"], ["set"], "inner")
    entries = entries.filter("least_size <= limit and size <= greatest_limit")
    return materialize(entries.select(*ROW_KEY, "bytes", "bucket"))


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with a unique ``set`` id and an array of hashed ``shingles``."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashed_sets = Shingles(batch["text"], shingle_words).hashed_sets()
            shingle_array = build_list_array(
                np.concatenate(hashed_sets).view(np.int64), list(map(len, hashed_sets))
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_array)

    schema = f"{texts.drop('text').schema.toDDL()}, shingles array<long>"
    shingle_sets = texts.mapInArrow(hash_shingles, schema)
    return materialize(shingle_sets.withColumn("set", F.monotonically_increasing_id()))
