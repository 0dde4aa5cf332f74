"""Test that injected benchmark items are detected at the target recall with exact edit distances."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadgauge.llm.cgk import CGKIndex, extract_windows, substring_edit_distance
from roadgauge.llm.decontamination import (
    LeakSearchSettings,
    drop_contaminated,
    find_leaks,
)
from roadgauge.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def generate_plain_text(seed: object, num_words: int) -> str:
    return " ".join(generate_prose(seed, num_words).replace(".", " ").split())


# Synthetic benchmark items covering every size class. The last uses a script without spaces.
BENCHMARK_ITEMS = [
    *(generate_plain_text(f"item {n}", 6 + 3 * n) for n in range(30)),
    generate_plain_text("dense", 40).replace(" ", "字"),
]


def benchmark(spark, rows=tuple(enumerate(BENCHMARK_ITEMS))):
    return create_small_df(spark, rows, "item_id long, text string")


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    row = np.zeros(len(text) + 1)
    symbols = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    for symbol in pattern:
        row = np.minimum(row + 1, np.append(np.inf, row[:-1] + (symbols != symbol)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def add_typos(text: str, edit_rate: float, seed: int) -> str:
    """Apply random substitutions, deletions and insertions, then normalize whitespace."""
    rng = random.Random(seed)
    for _ in range(round(edit_rate * len(text))):
        pos, (removed, added) = rng.randrange(len(text)), rng.choice(
            [(1, "q"), (1, ""), (0, "x")]
        )
        text = text[:pos] + added + text[pos + removed :]
    return " ".join(text.split())


@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    pattern, text = pattern.encode(), text.encode()
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_cgk_embedding_maps_insertion_to_small_hamming_distance():
    text = generate_plain_text("walk", 40)[:128].encode()
    data = np.frombuffer(text + b"x" + text[:-1], np.uint8)
    windows = extract_windows(data, np.array([0, 128]), 128)
    embeddings = [
        CGKIndex(windows, np.random.default_rng(seed)).embed(windows)
        for seed in range(99)
    ]
    assert np.mean(windows[0] != windows[1]) > 0.9
    assert np.median([np.mean(pair[:, 0] != pair[:, 1]) for pair in embeddings]) < 0.1


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_detects_exact_copies_at_every_offset_without_false_positives(
    spark, block_bytes
):
    injected = [
        (n, "z" * (7 * n + offset) + item)
        for n, item in enumerate(BENCHMARK_ITEMS)
        for offset in range(20)
    ]
    injected.append(
        (
            9,
            f"{generate_prose('long', 30_000)} {BENCHMARK_ITEMS[9].upper().replace(' ', '!! ')} end",
        )
    )
    texts = [
        *(text for _, text in injected),
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 200) for n in range(50)),
    ]
    settings = LeakSearchSettings(block_bytes=block_bytes)
    result = find_leaks(documents(spark, texts), benchmark(spark), settings)
    leaks = [list(map(tuple, row.leaks)) for row in result.orderBy("doc_id").collect()]
    assert leaks == [[(n, 0)] for n, _ in injected] + [[]] * (
        len(texts) - len(injected)
    )


def test_detects_edited_copies_at_target_recall_with_exact_distances(spark):
    item_ids = [n % 30 for n in range(450)]
    texts = [
        f"{generate_plain_text(n, 20 + n % 9)} {add_typos(BENCHMARK_ITEMS[item_id], 0.05, n)} {generate_plain_text(-n, 30)}"
        for n, item_id in enumerate(item_ids)
    ]
    rows = (
        find_leaks(documents(spark, texts), benchmark(spark))
        .filter("contaminated")
        .collect()
    )
    assert len(rows) >= 0.93 * len(texts)
    for row in rows:
        item_id = item_ids[row.doc_id]
        assert row.leaks == [
            (
                item_id,
                reference_edit_distance(
                    BENCHMARK_ITEMS[item_id].encode(), row.text.encode()
                ),
            )
        ]


@pytest.mark.parametrize("share", [0.1, 0.15, 0.2, 0.25])
def test_detects_exactly_the_copies_within_edit_threshold(spark, share):
    texts = [
        f"{generate_plain_text(n, 9)} {add_typos(BENCHMARK_ITEMS[n % 30], share, n)} {generate_plain_text(-n, 9)}"
        for n in range(90)
    ]
    docs, expected = documents(spark, texts), []
    for n, text in enumerate(texts):
        distance = reference_edit_distance(
            BENCHMARK_ITEMS[n % 30].encode(), text.encode()
        )
        expected.append(
            [(n % 30, distance)]
            if distance <= len(BENCHMARK_ITEMS[n % 30]) // 5
            else []
        )
    rows = find_leaks(docs, benchmark(spark)).orderBy("doc_id").collect()
    assert [row.leaks for row in rows] == expected
    clean_ids = {
        row.doc_id for row in drop_contaminated(docs, benchmark(spark)).collect()
    }
    assert clean_ids == {n for n, leaks in enumerate(expected) if not leaks}


@pytest.mark.parametrize("share", [0, 0.05, 0.2, 0.3])
def test_leaks_match_brute_force_for_evenly_spaced_edits(spark, share):
    # Space the edits evenly so that few long substrings of the synthetic items remain intact.
    rng, texts = random.Random(1), []
    items = [
        "".join(rng.choices("abcdef", k=length))
        for length in [*range(18, 46), 80, 81, 150]
    ]
    for item in items * 6:
        chars, edits, phase = list(item), int(share * len(item)), rng.random()
        for step in range(edits):
            pos = int((step + phase) * len(item) / edits)
            chars[pos] = rng.choice(["q", "", "x" + chars[pos]])
        texts.append("z" * rng.randrange(2) + "".join(chars) + "z" * rng.randrange(2))
    settings = LeakSearchSettings(max_edit_share=share)
    result = find_leaks(
        documents(spark, texts), benchmark(spark, list(enumerate(items))), settings
    )
    for row in result.collect():
        distances = enumerate(
            substring_edit_distance(i.encode(), row.text.encode()) for i in items
        )
        expected = [
            (n, edits) for n, edits in distances if edits <= int(share * len(items[n]))
        ]
        assert expected and row.leaks == expected


def test_detects_copy_when_many_items_share_a_prefix(spark):
    items = [
        f"which of these is {generate_plain_text(f'question {n}', 25)}"
        for n in range(60)
    ]
    text = f"{'which of these is ' * 4000}{add_typos(items[7], 0.15, 0)}"
    result = find_leaks(
        documents(spark, [text]), benchmark(spark, list(enumerate(items)))
    )
    assert result.first().leaks == [
        (7, reference_edit_distance(items[7].encode(), text.encode()))
    ]


def test_approximate_search_detects_lightly_edited_copies(spark):
    copies = [add_typos(BENCHMARK_ITEMS[n % 30], 0.05, n) for n in range(450)]
    texts = [
        f"{generate_plain_text(n, 20 + n % 9)} {copy} {generate_plain_text(-n, 30)}"
        for n, copy in enumerate(copies)
    ]
    result = find_leaks(
        documents(spark, texts), benchmark(spark), LeakSearchSettings(approximate=True)
    )
    assert result.filter("contaminated").count() >= 0.93 * len(texts)


def test_partial_overlap_is_not_flagged_as_contamination(spark):
    docs = documents(
        spark,
        [generate_prose(1, 50) + BENCHMARK_ITEMS[29][:300] + generate_prose(2, 50)],
    )
    assert not find_leaks(docs, benchmark(spark)).first().contaminated


def test_short_items_match_on_word_boundaries_unless_below_min_size(spark, caplog):
    items = benchmark(
        spark, [(1, "Who wrote Hamlet?"), (2, "who wrote hamlet"), (3, "東京は?")]
    )
    expected = {
        "Quiz: «WHO wrote\nHamlet»": [(1, 0), (2, 0)],
        "who wrote hamlets": [],
        "who wrote Macbeth?": [],
        "さて東京はどこ": [(3, 0)],
    }
    docs = documents(spark, list(expected))
    assert {
        row.text: row.leaks for row in find_leaks(docs, items).collect()
    } == expected
    assert (
        find_leaks(docs, items, LeakSearchSettings(min_item_bytes=18))
        .filter("contaminated")
        .isEmpty()
    )
    assert "skipping 3 benchmark items" in caplog.text


def test_multi_block_benchmark_scans_documents_once(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs = documents(spark, BENCHMARK_ITEMS).mapInArrow(
        count_rows, "doc_id long, text string"
    )
    assert (
        drop_contaminated(
            docs, benchmark(spark), LeakSearchSettings(block_bytes=1000)
        ).collect()
        == []
    )
    assert rows_scanned.value == len(BENCHMARK_ITEMS)


def test_handles_edge_case_items_and_ids_and_preserves_extra_columns(spark):
    items = [
        (None, BENCHMARK_ITEMS[5]),
        (1, None),
        (2, ""),
        (3, "the"),
        (4, BENCHMARK_ITEMS[6]),
        (4, BENCHMARK_ITEMS[6]),
    ]
    texts = [BENCHMARK_ITEMS[5], BENCHMARK_ITEMS[6], BENCHMARK_ITEMS[6], "the", None]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 1, 1, 1, None]), "leaks"
    )
    result = find_leaks(docs, benchmark(spark, items))
    expected = {
        BENCHMARK_ITEMS[5]: [(None, 0)],
        BENCHMARK_ITEMS[6]: [(4, 0)],
        "the": [(3, 0)],
        None: [],
    }
    assert {row.text: row.leaks for row in result.collect()} == expected
    assert_extra_columns_preserved(result)
    clean_docs = drop_contaminated(docs, benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    assert {row.text for row in clean_docs.collect()} == {None}


def test_empty_inputs(spark):
    assert find_leaks(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        find_leaks(documents(spark, BENCHMARK_ITEMS[:1]), benchmark(spark, []))
        .first()
        .leaks
        == []
    )
