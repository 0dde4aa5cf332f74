"""Test near-duplicate grouping against brute force, plus MinHash and connected components."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from roadgauge.llm import near_duplicates
from roadgauge.llm.minhash import MinHashScheme, min_required_matches
from roadgauge.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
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


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple[int, int, bool]]:
    shingle_sets, groups = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return [(len(shingle_sets[n]), group, group == n) for n, group in enumerate(groups)]


def build_corpus() -> list[str | None]:
    base_text = generate_prose("base", 200)
    chain = [generate_prose("chain", 150, "dd")]
    long_text = generate_prose("long", 30_000)
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    numbered_words = [f"w{n}" for n in range(22)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base_text, n % 11, n) for n in range(120)),
        *(replace_random_words(generate_prose("crowd", 200), 3, n) for n in range(40)),
        *chain,
        *(f"{generate_prose('shared', 60)} {generate_prose(n, 8)}" for n in range(30)),
        *(" ".join(numbered_words[:length]) for length in (22, 19, 16)),
        "Two  WORDS",
        "two words",
        "É one",
        "é one",
        long_text,
        replace_random_words(long_text, 100, 0),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "tile"), [(3, 85, 1000), (3, 85, 8), (5, 80, 20)]
)
def test_groups_match_brute_force_regardless_of_tile_size(spark, size, percent, tile):
    texts = build_corpus()
    settings = NearDuplicateSettings(size, percent / 100, tile_documents=tile)
    grouped = group_near_duplicates(documents(spark, texts), settings).orderBy("doc_id")
    actual = list(
        map(tuple, grouped.select("n_shingles", "component_id", "kept").collect())
    )
    assert actual == brute_force_duplicate_groups(texts, size, percent)


def test_shuffle_size_scales_linearly_with_templated_pages(spark, monkeypatch):
    shuffled_bytes = []
    original_forests = near_duplicates._forests

    def record_shuffled_bytes(*args, regroup):
        for forest in original_forests(*args, regroup=regroup):
            shuffled_bytes[-1] += regroup * (
                forest.groupBy().sum("bytes").first()[0] or 0
            )
            yield forest

    monkeypatch.setattr(near_duplicates, "_forests", record_shuffled_bytes)
    for count in (1000, 2000):
        unique_suffixes = (
            " ".join(f"page{n}word{i}" for i in range(30)) for n in range(count)
        )
        pages = [
            f"{generate_prose('template', 200)} {suffix}" for suffix in unique_suffixes
        ]
        shuffled_bytes.append(0)
        docs = documents(spark, [*pages, f"{pages[7]} more"])
        grouped = group_near_duplicates(
            docs, NearDuplicateSettings(3, 0.85, tile_documents=50)
        )
        assert grouped.filter("not kept").select(
            "doc_id", "component_id"
        ).collect() == [(count, 7)]
    assert shuffled_bytes[1] < 2.4 * shuffled_bytes[0]


def test_min_required_matches_is_smallest_count_reaching_posterior_threshold():
    similarity = np.linspace(0, 1, 200_001)

    def compute_tail_probability(matches: int) -> float:
        density = similarity**matches * (1 - similarity) ** (64 - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(64, 0.8, 0.001)
    assert (
        compute_tail_probability(min_matches - 1)
        < 0.001
        <= compute_tail_probability(min_matches)
    )


@pytest.mark.parametrize(("shared", "fewest", "most"), [(160, 0.95, 1), (100, 0, 0.01)])
def test_minhash_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, fewest, most
):
    scheme = MinHashScheme(0.8, 0.05, seed=1)
    rng = np.random.default_rng(0)
    passed = []
    for _ in range(1000):
        union = rng.integers(0, 1 << 64, 200, np.uint64)
        num_exclusive = (200 - shared) // 2
        signatures = np.stack(
            [
                scheme.signature(union[num_exclusive:]),
                scheme.signature(union[:-num_exclusive]),
            ]
        )
        shares_band = np.equal(*scheme.band_keys(signatures)).any()
        passed.append(
            shares_band and len(scheme.survivors(signatures, 0, np.array([1]))) == 1
        )
    assert fewest <= np.mean(passed) <= most


def test_connected_components_of_shuffled_chain_and_star(shuffling_spark):
    chain = random.Random(0).sample(range(1, 60), 59)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (99, n) for n in range(70, 80)
    ]
    result = find_connected_components(
        create_small_df(shuffling_spark, edges, "node long, root long")
    )
    expected = dict.fromkeys(range(2, 60), 1) | dict.fromkeys([*range(71, 80), 99], 70)
    assert sorted(map(tuple, result.collect())) == sorted(expected.items())


def test_handles_null_ids_duplicates_and_extra_columns(spark):
    text_a = generate_prose(1, 200)
    text_b = generate_prose(2, 200)
    texts = [
        text_a,
        text_a,
        replace_random_words(text_a, 1, 0),
        text_b,
        text_b,
        text_a,
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 1, 2, 2, 3, None, 4]), "kept"
    )
    grouped = group_near_duplicates(docs)
    actual = (
        grouped.orderBy("doc_id").select("doc_id", "component_id", "kept").collect()
    )
    component_rows = [
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (3, 1, False),
    ]
    assert list(map(tuple, actual)) == [
        (None, None, True),
        *component_rows,
        (4, 4, True),
    ]
    assert_extra_columns_preserved(grouped)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        1,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
