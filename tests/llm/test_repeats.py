"""Tests for suffix sorting and repeated-passage removal against brute-force references."""

import os
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadgauge.llm.repeats import remove_repeats
from roadgauge.llm.suffix_sort import SHALLOW_BYTES, deep_shallow_sort
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    replace_random_words,
    with_conflicting_columns,
)

PIECES = [
    b"",
    b"a",
    b"b",
    b"\x00",
    b"\xff",
    b"a" * (SHALLOW_BYTES - 1),
    b"\x00" * SHALLOW_BYTES,
]


def brute_force_repeats(
    texts: list[str | None], min_bytes: int, min_words: int = 0
) -> list[tuple[list, bytes]]:
    def get_windows(data: bytes) -> list[slice]:
        words = list(re.finditer(rb"\S+", data)) if min_words else []
        word_windows = [
            slice(a.start(), b.end()) for a, b in zip(words, words[min_words - 1 :])
        ]
        byte_windows = [
            slice(start, start + min_bytes)
            for start in range(len(data) - min_bytes + 1)
        ]
        return byte_windows + [
            window for window in word_windows if window.stop - window.start != min_bytes
        ]

    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[window] for data in encoded_texts for window in get_windows(data)
    )
    results = []
    for data in encoded_texts:
        mask = bytearray(len(data))
        for window in get_windows(data):
            if window_counts[data[window]] > 1:
                mask[window] = b"\x01" * len(data[window])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def build_corpus() -> list[str | None]:
    passage = generate_prose("passage", 90)
    base = generate_prose("base", 400)
    cyrillic = generate_prose("foreign", 80, "dd")
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(n, 5 * n + 1)} {passage} {generate_prose(-n, 70)}"
            for n in range(12)
        ),
        *(replace_random_words(base, n % 5, n) for n in range(14)),
        f"é{cyrillic}ö",
        f"©{cyrillic}ü",
        "a" * 400,
        "b" * 401,
        "ab " * 700 + "end",
        generate_prose("twice", 90) + " and " + generate_prose("twice", 90),
        generate_prose("long", 20_000)
        + base[500:1100]
        + generate_prose("longer", 9000),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=6).map(b"".join), min_size=1)
)
def test_deep_shallow_sort_returns_sort_order_and_lcp_array(strings):
    order, lcp = deep_shallow_sort(strings)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(strings))
    ]


@pytest.mark.parametrize(
    ("size", "max_group"), [(400, 2000), (400, 2), (250, 5), (17, 1)]
)
def test_removal_matches_brute_force_for_any_max_group_size(spark, size, max_group):
    texts = build_corpus()
    rows = (
        remove_repeats(documents(spark, texts), size, max_group)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == brute_force_repeats(texts, size)


def test_repeat_must_reach_min_length_within_one_document(spark):
    below_min = generate_prose(1, 200)[:399]
    at_min = generate_prose(2, 200)[:400]
    texts = [
        f"1{below_min}2",
        f"3{below_min}4",
        f"5{at_min}6",
        f"7{at_min}8",
        at_min[:200],
        at_min[200:],
    ]
    rows = remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == [*texts[:2], "56", "78", *texts[4:]]


def test_handles_edge_case_ids_split_utf8_characters_and_extra_columns(spark):
    shared = generate_prose(1, 100)
    duplicate = generate_prose(2, 100)
    unique = generate_prose(3, 100)
    texts = [f"aé{shared}öb", f"c©{shared}üd", duplicate, duplicate, unique, None]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None, 1, 1, 1, 2]), "kept_text"
    )
    result = remove_repeats(docs)
    kept_texts = [row.kept_text for row in result.collect()]
    assert sorted(kept_texts) == sorted(["ab", "cd", "", "", unique, ""])
    assert_extra_columns_preserved(result)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_word_ngram_and_byte_window_removal_matches_brute_force(shuffling_spark):
    short = "a é\tb\nc  d e"
    texts = [
        *build_corpus(),
        short,
        f"x {short}",
        f"y{short}",
        "1 2 3",
        "4 5 6",
        "1 2 3 4 5 6",
        "o " * 7,
    ]
    ngram_spans = defaultdict(list)
    for n, text in enumerate(texts):
        words = list(re.finditer(rb"\S+", data := (text or "").encode()))
        for first, last in zip(words, words[5:]):
            ngram_spans[data[first.start() : last.end()]].append(
                (n, first.start(), last.end())
            )
    spans = [
        (n, *span)
        for n, (doc_spans, _) in enumerate(brute_force_repeats(texts, 250))
        for span in doc_spans
    ]
    spans += [
        span
        for occurrences in ngram_spans.values()
        if len(occurrences) > 1
        for span in occurrences
    ]
    rows = remove_repeats(documents(shuffling_spark, texts), 250, min_words=6).collect()
    removed = [
        (row.doc_id, offset)
        for row in rows
        for span in row.removed_spans
        for offset in range(*span)
    ]
    assert sorted(removed) == sorted(
        {(n, offset) for n, *span in spans for offset in range(*span)}
    )
