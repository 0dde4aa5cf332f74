"""Tests that SimHash groups match an all-pairs comparison regardless of the search plan."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from roadgauge.llm import hamming, simhash
from roadgauge.llm.hamming import BitPartitioning, ProbePlanner
from roadgauge.llm.simhash import SimHashSettings, group_by_simhash, find_hamming_links
from roadgauge.llm.stars import find_connected_components
from roadgauge.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    replace_random_words,
    with_conflicting_columns,
    split_words,
)

TRIGRAM_SETTINGS = SimHashSettings(shingle_words=3)


def plain_fingerprint(text: str | None, width: int = 3) -> int:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    roots = {}
    for root in range(len(fingerprints)):
        stack = [] if root in roots else [root]
        while stack:
            current = fingerprints[stack.pop()]
            for n, other in enumerate(fingerprints):
                if (
                    n not in roots
                    and ((current ^ other) % 2**64).bit_count() <= max_distance
                ):
                    roots[n] = root
                    stack.append(n)
    return [roots[n] for n in range(len(fingerprints))]


def generate_clustered_fingerprints() -> list[int]:
    """Generate chains with 1-5 bit steps, a dense cluster, and a group sharing a 40-bit prefix."""
    rng, fingerprints = random.Random(1), {0, 7, 2**63, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    noisy_bits = rng.sample(range(64), 20)
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(noisy_bits, 6)) for _ in range(300)
    }
    fingerprints |= {0xABCDE12345 << 24 | rng.getrandbits(24) for _ in range(400)}
    return sorted(value - (value >> 63 << 64) for value in fingerprints)


def build_probe_planner(fingerprints: np.ndarray, num_partitions: int) -> ProbePlanner:
    bits = hamming.to_bit_matrix(fingerprints).astype(float)
    layout = BitPartitioning(
        hamming.group_correlated_bits(bits.T @ bits, len(bits), num_partitions)
    )
    return ProbePlanner(layout, layout.histograms(fingerprints), 3)


def test_groups_match_brute_force(shuffling_spark):
    texts = [
        replace_random_words(generate_prose(n % 6, 400), n // 6, n) for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\t B ",
        "É",
        "é",
        "a b c d",
        "go " * 99,
        generate_prose("long", 40_000),
    ]
    expected = list(map(plain_fingerprint, texts))
    components = reference_connected_components(expected)
    assert len(set(components)) < len(set(expected))

    grouped_df = group_by_simhash(documents(shuffling_spark, texts), TRIGRAM_SETTINGS)
    rows = grouped_df.orderBy("doc_id").collect()
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == components
    assert [row.doc_id for row in rows if row.kept] == sorted(set(components))


@pytest.mark.parametrize(
    ("max_distance", "partitions", "tile_rows"),
    [(3, None, 16), (3, 2, 1024), (4, 3, 50), (2, 7, 99)],
)
def test_components_match_reference_for_any_layout(
    spark, max_distance, partitions, tile_rows
):
    values = generate_clustered_fingerprints()
    settings = SimHashSettings(
        3, max_distance, partitions=partitions, tile_rows=tile_rows
    )
    df = create_small_df(
        spark, [[value] for value in values], "fingerprint long"
    ).repartition(3)
    roots = dict(find_connected_components(find_hamming_links(df, settings)).collect())
    expected = [
        values[root] for root in reference_connected_components(values, max_distance)
    ]
    assert [roots.get(value, value) for value in values] == expected


def test_skewed_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    entries = spark.range(600).selectExpr(
        "5L as bucket", "id as fingerprint", "id < 400 as filed", "id >= 100 as probing"
    )
    tiles = simhash._assign_tiles(entries, 50).selectExpr(
        "tile", "int(filed) f", "int(probing) p"
    )
    sizes = [row[1:] for row in tiles.groupBy("tile").sum("f", "p").collect()]
    assert (
        sum(num_indexed * num_probes for num_indexed, num_probes in sizes) == 400 * 500
    )
    assert max(map(max, sizes)) < 75


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((50, 4, 5)).cumsum(axis=2)
    valid_allocations = [
        steps for steps in product(range(5), repeat=4) if sum(steps) == 4
    ]
    for row_costs, thresholds in zip(costs, hamming.allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda steps: row_costs[range(4), steps].sum()
        )


def test_correlated_bits_share_a_partition_that_skewed_fingerprints_skip():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 30_000)
    correlated_bits = list(range(1, 64, 4))
    values[:20_000] &= ~sum(1 << bit for bit in correlated_bits)
    planner = build_probe_planner(values, 4)
    assert sorted(planner.layout.partitions[0]) == correlated_bits
    thresholds = planner.thresholds(values)
    assert (thresholds.sum(axis=1) == 0).all()
    assert (thresholds[:20_000, 0] == -1).all() and (
        thresholds[20_000:] == 0
    ).mean() > 0.99


def test_candidate_estimates_are_exact_for_one_segment_and_close_for_independent_segments():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    for num_partitions, tolerance in ((8, 1e-9), (4, 0.2)):
        planner = build_probe_planner(values, num_partitions)
        for bits, estimate in zip(
            planner.layout.partitions, planner.candidates(values[:1])[0]
        ):
            distances = hamming.to_bit_matrix(values ^ values[0])[:, bits].sum(axis=1)
            assert estimate[3] == pytest.approx((distances <= 3).sum(), rel=tolerance)


def test_partitions_widen_as_corpus_grows():
    assert [hamming.choose_partition_count(10**power, 3) for power in (3, 6, 11)] == [
        4,
        4,
        2,
    ]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    text_a, text_b, text_c = (generate_prose(n, 50) for n in range(3))
    docs = documents(
        spark,
        [text_a, text_a, text_a, text_b, text_c, None, ""],
        [4, 4, None, 4, None, 9, 8],
    )
    result = group_by_simhash(
        with_conflicting_columns(docs, "fingerprint", "kept", "root")
    )
    assert_extra_columns_preserved(result)
    rows = result.select("text", "doc_id", "component_id", "kept").collect()
    assert len(rows) == 7 and set(rows) == {
        (text_a, 4, 4, True),
        (text_a, None, 4, False),
        (text_b, 4, 4, True),
        (text_c, None, None, True),
        (None, 9, 8, False),
        ("", 8, 8, True),
    }


def test_empty_table_has_no_groups(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []


def generate_templated_fingerprints(
    count: int, templated_fraction: float
) -> np.ndarray:
    """Generate distinct fingerprints; the given fraction differ from one template in ~10% of bits."""
    rng = np.random.default_rng(3)
    flip_rates = np.where(rng.random(count) < templated_fraction, 0.1, 0.5)
    bits = rng.random((count, 64)) < flip_rates[:, None]
    return np.unique(np.packbits(bits, axis=1).view("<i8"))


def planned(sample: np.ndarray, corpus_size: int) -> list[list[int]]:
    bits = hamming.to_bit_matrix(sample).astype(float)
    return hamming.choose_bit_partitions(
        bits.T @ bits * corpus_size / len(sample), sample, corpus_size, 3
    )


def test_partitions_widen_as_templated_corpus_grows():
    uniform = generate_templated_fingerprints(1024, 0)
    skewed = generate_templated_fingerprints(1024, 1 / 3)
    assert len(planned(uniform, 10**7)) == 4
    assert [len(planned(skewed, size)) for size in (10**4, 10**7, 10**11)] == [4, 2, 1]
    for size in (10**7, 10**11):
        wide, narrow = (planned(skewed, planned_size) for planned_size in (size, 10**4))
        costs = [
            hamming.estimate_search_cost(layout, skewed, size, 3)
            for layout in (wide, narrow)
        ]
        assert costs[0] < costs[1]


def test_groups_match_brute_force_with_skew_aware_partitioning(spark, monkeypatch):
    values = generate_templated_fingerprints(1500, 0.9)
    df = create_small_df(spark, zip(values.tolist()), "fingerprint long")
    monkeypatch.setattr(hamming, "PROBE_COST", 0.5)
    assert len(planned(values, len(values))) < 4

    expected = np.arange(len(values))
    adjacency = hamming.hamming_distances(values[:, None], values) <= 3
    while (
        propagated := np.where(adjacency, expected, len(values)).min(axis=1)
    ).sum() < expected.sum():
        expected = propagated
    roots = dict(
        find_connected_components(find_hamming_links(df, SimHashSettings())).collect()
    )
    assert [roots.get(value, value) for value in values.tolist()] == values[
        expected
    ].tolist()
    assert len(set(expected)) < len(values)
