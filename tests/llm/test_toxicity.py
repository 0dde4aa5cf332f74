"""Tests for block-max search against dense dot products, and scoring against a Python reference."""

import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from roadgauge.llm import block_max
from roadgauge.llm.block_max import PostingsBlock, BlockMaxIndex, Vectors
from roadgauge.llm.toxicity import NeighbourSettings, fit_toxicity_model, score_toxicity
from roadgauge.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic toxic terms.
INSULTS = ["zorp", "blarg", "grobnik", "grobnak"]


def rude(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        [generate_prose(seed, 150), *rng.choices(INSULTS, k=rng.randint(1, 3))]
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


CORPUS = [
    generate_prose(n, 20 + n, "dd" if n % 5 == 1 else "aa") if n % 5 else rude(n)
    for n in range(400)
]
KNOWN_LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [*KNOWN_LABELS[:9], (None, 1), (301, None), (999, 1)]
    with mock.patch.multiple(block_max, BLOCK_VECTORS=70, DENSE_FROM=9):
        return fit_toxicity_model(
            documents(spark, CORPUS), labels(spark, KNOWN_LABELS + edge_case_labels)
        )


def sparse(dense: np.ndarray) -> Vectors:
    terms = np.flatnonzero(dense.any(axis=0))
    row_indices, term_indices = np.nonzero(dense[:, terms])
    return Vectors(
        len(dense),
        row_indices,
        term_indices,
        terms,
        dense[row_indices, terms[term_indices]],
    )


def dense_to_block(dense: np.ndarray) -> PostingsBlock:
    return PostingsBlock(
        sparse(dense), np.ones(dense.any(axis=0).sum()), np.ones(len(dense))
    )


def terms_of(text: str) -> Counter:
    words = re.findall(r"[^\x00-/:-`{-\x7f]+", text.lower())
    return Counter(words + [f"{word[:5]}*" for word in words if len(word) > 5])


def emphasis(
    term: str,
    toxic_freq: int,
    clean_freq: int,
    num_toxic: int = 60,
    num_clean: int = 240,
) -> float:
    observed = np.array(
        [[toxic_freq, clean_freq], [num_toxic - toxic_freq, num_clean - clean_freq]]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    g_statistic = 2 * sum(
        o * math.log(o / e) for o, e in zip(observed.flat, expected.flat) if o
    )
    gain = (
        (toxic_freq / num_toxic > clean_freq / num_clean)
        * max(g_statistic - 10, 0)
        * (toxic_freq / (toxic_freq + clean_freq + 1)) ** 6
    )
    return term.isalpha() * 10 / (10 + toxic_freq + clean_freq) + gain


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_index_returns_exact_top_k_with_ties_broken_by_id(k):
    rng = np.random.default_rng(k)
    nonzero_mask = rng.random((1100, 40)) < 0.8 ** np.arange(3, 43)
    dense = rng.integers(1, 4, nonzero_mask.shape) * nonzero_mask / 4
    ids_by_block = np.array_split(rng.permutation(1000), 7)
    index = BlockMaxIndex(
        [dense_to_block(dense[ids]) for ids in ids_by_block], ids_by_block
    )
    queries = dense[1000:]
    results = index.nearest(sparse(queries), index.rows_of(sparse(queries).terms), k)
    for query, neighbour_ids, scores in zip(queries, *results, strict=True):
        products = dense[:1000] @ query
        top_k = [n for n in np.argsort(-products, kind="stable")[:k] if products[n] > 0]
        assert (list(neighbour_ids[scores > 0]), list(scores[scores > 0])) == (
            top_k,
            list(products[top_k]),
        )


def test_prunes_block_with_low_score_upper_bound():
    high_block, low_block = (
        dense_to_block(np.full((5, 2), weight)) for weight in (0.9, 0.1)
    )
    index = BlockMaxIndex([low_block, high_block], [np.arange(5), np.arange(5, 10)])
    query = sparse(np.ones((1, 2)))
    with mock.patch.object(low_block, "contenders") as mock_contenders:
        assert index.nearest(query, index.rows_of(query.terms), 3)[0].tolist() == [
            [5, 6, 7]
        ]
    mock_contenders.assert_not_called()


def test_classifies_held_out_texts_and_reports_evidence(spark, model):
    toxic_texts = [
        *map(rude, range(1000, 1030)),
        f"{generate_prose('long', 20_000)} ZORP, blarg!",
        "you grobnuk",
    ]
    clean_texts = [generate_prose(n, 150) for n in range(2000, 2030)]
    rows = (
        score_toxicity(documents(spark, toxic_texts + clean_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in rows] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert [sorted(row.terms) for row in rows[30:33]] == [
        ["blarg", "zorp"],
        ["grobn*"],
        [],
    ]
    assert all(row.neighbours[0].doc_id % 5 == 0 for row in rows[:30])


def test_neighbours_and_scores_match_reference(spark, model):
    term_counts = list(map(terms_of, CORPUS))
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    class_doc_freqs = Counter(
        (term, toxic) for n, toxic in KNOWN_LABELS for term in term_counts[n]
    )
    factors = {
        term: (1 + math.log(401 / (1 + doc_freqs[term])))
        * emphasis(term, class_doc_freqs[term, 1], class_doc_freqs[term, 0])
        for term, _ in class_doc_freqs
    }

    def to_unit_vector(counts: Counter) -> dict[str, float]:
        weights = {
            t: (1 + math.log(counts[t])) * factors[t]
            for t in counts.keys() & factors.keys()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    examples = [(n, to_unit_vector(term_counts[n]), toxic) for n, toxic in KNOWN_LABELS]
    texts = [*CORPUS[295:320], "zorp", "unheard-of"]
    rows = score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        query = to_unit_vector(terms_of(text))
        scored = [
            (n, sum(query[t] * v.get(t, 0) for t in query), toxic)
            for n, v, toxic in examples
        ]
        nearest = [
            candidate
            for candidate in sorted(scored, key=lambda x: -x[1])[:10]
            if candidate[1]
        ]
        assert np.ravel(row.neighbours) == pytest.approx(np.ravel(nearest))
        _, cosines, toxic = np.array(nearest or [(0, 0, 0.2)]).T
        vote = np.average(toxic, weights=1 / (1.01 - cosines))
        odds = ((vote + 0.01) / (1.01 - vote)) ** model.slope * math.exp(
            model.intercept
        )
        assert row.score == pytest.approx(odds / (1 + odds))


def test_neighbour_ties_are_broken_by_lowest_doc_id(spark):
    docs = documents(
        spark, ["same words" + "!" * n for n in range(9)], range(8, -1, -1)
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(9)])
    tied_model = fit_toxicity_model(docs, labels_df, NeighbourSettings(neighbours=3))
    assert score_toxicity(docs, tied_model).first().neighbours == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 1, 0),
    ]


def test_handles_edge_case_rows_extra_columns_and_empty_table(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    result = score_toxicity(with_conflicting_columns(docs, "score", "terms"), model)
    scores = [row.score for row in result.collect()]
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert_extra_columns_preserved(result)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_fit_caps_sample_size_and_handles_empty_labels_and_edge_case_texts(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    empty_model = fit_toxicity_model(docs, labels(spark, []))
    assert max(row.score for row in score_toxicity(docs, empty_model).collect()) < 0.02
    labels_df = labels(spark, [(n, n % 2) for n in range(len(EDGE_CASE_TEXTS))])
    assert fit_toxicity_model(docs, labels_df).examples == len(EDGE_CASE_TEXTS) - 1
    assert (
        fit_toxicity_model(docs, labels_df, NeighbourSettings(max_examples=3)).examples
        <= 3
    )
