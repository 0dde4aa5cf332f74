"""Test importance resampling against a pure-Python reference that counts every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadgauge.llm import importance
from roadgauge.llm.importance import ResamplingSettings, importance_resample
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_resampling(
    texts: list, targets: list, max_ngram_size: int, percent: int
) -> list[tuple]:
    """Return the expected ``COLUMNS`` values for each text, using its list index as its ID."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        return [
            zlib.crc32(b" ".join(words[start : start + length])) % 10_000
            for length in range(1, max_ngram_size + 1)
            for start in range(len(words) - length + 1)
        ]

    source_counts, target_counts = (
        Counter(b for text in corpus for b in hash_ngrams(text))
        for corpus in (texts, targets)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for n, text in enumerate(texts):
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        id_hash = int(hashlib.sha256(f"2024:{n}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append((n, len(hash_ngrams(text)), weight, weight + gumbel_noise))
    eligible = sorted(
        (-score, n) for n, *_, score in rows if len(tokenize(texts[n])) >= 20
    )
    sampled = eligible[: percent * len(eligible) // 100]
    ranks = {n: rank for rank, (_, n) in enumerate(sampled, start=1)}
    return [(*row, ranks.get(row[0])) for row in rows]


@pytest.mark.parametrize("longest_run", [1, 3])
def test_resampling_matches_reference(shuffling_spark, longest_run):
    texts = [
        generate_prose(n, 15 + n % 30, "aabb"[n % 2 * 2 :][:2]) for n in range(110)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "Don't_STOP:ÉÉ\x7f\x80z",
        generate_prose("long", 30_000, "dd"),
        "x" * 70_000,
    ]
    texts += ["one" + " " * 70_000 + "two" + "!" * 70_000 + "three four"]
    targets = [generate_prose(f"target {n}", 300, "bb") for n in range(9)] * 2 + [
        None,
        "",
    ]
    docs, target = (documents(shuffling_spark, corpus) for corpus in (texts, targets))
    result = importance_resample(
        docs, target, ResamplingSettings(share=0.29, longest_run=longest_run)
    )
    expected = reference_resampling(texts, targets, longest_run, 29)
    assert sorted(result.select(COLUMNS).collect()) == expected


def test_sampling_prefers_documents_similar_to_target(spark):
    docs = documents(
        spark, [generate_prose(n, 60, "aa" if n % 5 else "cc") for n in range(100)]
    )
    target = documents(spark, [generate_prose("target", 3000, "cc")])
    sampled = importance_resample(docs, target).filter("rank is not null").collect()
    assert len(sampled) == 10 and all(row.doc_id % 5 == 0 for row in sampled)


def test_breaks_score_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "_noise", lambda seed: F.lit(0))
    docs = documents(spark, [generate_prose(0, 30)] * 40, range(39, -1, -1))
    sampled = (
        importance_resample(docs, docs)
        .filter("rank is not null")
        .select("doc_id", "rank")
    )
    assert sorted(sampled.collect()) == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_sample_size_rounds_down_without_floating_point_error():
    assert (
        ResamplingSettings(share=0.29).draws(100) == 29
        and ResamplingSettings().draws(19) == 1
    )


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_target(spark):
    docs = documents(spark, [generate_prose(0, 30)] * 3 + [None], [1, 1, None, 2])
    docs = with_conflicting_columns(docs, "score", "rank", "buckets", "loss")
    result = importance_resample(
        docs, documents(spark, []), ResamplingSettings(share=1)
    )
    assert_extra_columns_preserved(result)
    null_id_row, first, second, null_text_row = result.orderBy("doc_id").collect()
    assert first == second and first.rank == 1
    assert (null_id_row.weight, null_id_row.score, null_id_row.rank) == (
        first.weight,
        None,
        None,
    )
    assert (null_text_row.n_features, null_text_row.weight, null_text_row.rank) == (
        0,
        0,
        None,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        importance_resample(documents(spark, []), documents(spark, ["a b"])).collect()
        == []
    )
