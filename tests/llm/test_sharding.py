"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadgauge.llm.sharding import interleave_shards, write_shards
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
)

SKEWED_SOURCE_EXPR = "case when id < 2000 then 'hot' when id < 2500 then '' when id < 2900 then 'rare' end"


def create_mixture_df(spark, source_expr: str = SKEWED_SOURCE_EXPR):
    return spark.range(3003).selectExpr(
        "id as doc_id", "'same' as text", f"{source_expr} as source"
    )


def places(sharded_df) -> dict[int, tuple[int, int]]:
    return {row.doc_id: (row.shard, row.slot) for row in sharded_df.collect()}


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shards_and_shard_prefixes_preserve_source_distribution(spark):
    rows = interleave_shards(create_mixture_df(spark), 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    for num_slots in (429, 60):
        counts = Counter(
            (row.shard, row.source) for row in rows if row.slot < num_slots
        )
        for source, size in Counter(row.source for row in rows).items():
            assert all(
                abs(counts[shard, source] - size * num_slots / 3003) < 3
                for shard in range(7)
            )


@pytest.mark.parametrize(
    "copies", ["1", "if(doc_id % 9 = 0, 2, 1)", "if(doc_id = 7, 1500, 1)"]
)
def test_assignments_match_reference_sort_by_fractional_rank(spark, copies):
    docs = create_mixture_df(spark).withColumn(
        "copy", F.explode(F.expr(f"sequence(1, {copies})"))
    )
    source_key = "to_json(array(source))"
    hashed = docs.selectExpr(
        source_key,
        f"xxhash64(42, {source_key})",
        "xxhash64(42, doc_id, text)",
        "doc_id",
    )
    hashed, ranks, sort_keys = sorted(hashed.collect()), Counter(), []
    sizes = Counter(source for source, *_ in hashed)
    for source, source_hash, _, doc_id in hashed:
        sort_keys.append(
            (
                (ranks[source] + source_hash % 2**32 / 2**32) / sizes[source],
                source,
                doc_id,
            )
        )
        ranks[source] += 1
    rows = interleave_shards(docs, 7).orderBy("shard", "slot").collect()
    assert [row.doc_id for row in rows] == [doc_id for *_, doc_id in sorted(sort_keys)]
    assert_shards_balanced_and_contiguous(rows, 7)


def test_assignments_depend_on_seed_not_spark_config(spark, shuffling_spark):
    other_spark = shuffling_spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", "3")
    other_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = places(interleave_shards(create_mixture_df(spark), 7))
    assert (
        places(interleave_shards(create_mixture_df(other_spark).repartition(5), 7))
        == expected
    )
    reseeded = places(interleave_shards(create_mixture_df(spark), 7, seed=1))
    assert (
        sum(reseeded[doc_id][0] == expected[doc_id][0] for doc_id in expected)
        < 3003 / 5
    )


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = interleave_shards(
        create_mixture_df(spark, "cast(least(id, 500) as string)"), 5
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 5)
    assert (
        min(Counter(row.shard for row in rows if row.doc_id < 500)[n] for n in range(5))
        > 60
    )


@pytest.mark.parametrize("size", [0, 1, 9])
def test_assigns_every_row_of_small_inputs_with_duplicates_and_nulls(spark, size):
    docs = documents(spark, [None] * size, [None] * size).withColumn(
        "source", F.col("text")
    )
    rows = interleave_shards(docs, 4).collect()
    assert len(rows) == size
    assert_shards_balanced_and_contiguous(rows, 4)


def test_written_shards_preserve_all_columns(spark, tmp_path):
    docs = documents(spark, ["", "long " * 100_000, "c"]).withColumn(
        "source", F.lit("web")
    )
    sharded_df = interleave_shards(with_conflicting_columns(docs, "shard"), 2)
    assert_extra_columns_preserved(sharded_df)
    projected_df = sharded_df.select("doc_id", "text", "shard", "slot")
    written_df = write_shards(projected_df, str(tmp_path / "shards"))
    assert sorted(written_df.collect()) == sorted(projected_df.collect())
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
    }
