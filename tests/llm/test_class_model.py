"""Tests for the class-based language model, using a Python reference and a known grammar."""

import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest

from roadgauge.llm.class_model import (
    ClassModelSettings,
    fit_class_model,
    score_documents,
)
from roadgauge.llm.word_classes import find_best_classes, likelihood
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

SMALL_SETTINGS = ClassModelSettings(
    classes=6, single_words=30, word_groups=8, exchange_steps=2, carried_words=50
)
GRAMMAR = [
    ["the", "a", "this"],
    ["cat", "dog", "bird", "fox"],
    ["sees", "likes", "hunts"],
]


def tokenize_text(text: str | None) -> list[str]:
    return [*map(bytes.decode, split_words(text)), ""]


def reference_exchange(
    tokens: list, word_to_class: dict, word: object, num_classes: int
) -> int:
    """Find a word's best class by brute force, recomputing the likelihood for each candidate."""

    def log_likelihood(candidate_class: int) -> float:
        class_ids = [
            candidate_class if token == word else word_to_class[token]
            for token in tokens
        ]
        bigram_counts = Counter(pairwise([0, *class_ids])).values()
        class_counts = Counter(class_ids).values()
        return sum(n * log(n) for n in bigram_counts) - 2 * sum(
            n * log(n) for n in class_counts
        )

    return max([word_to_class[word], *range(1, num_classes + 1)], key=log_likelihood)


def test_exchange_step_matches_brute_force():
    rng = np.random.default_rng(0)
    tokens = [*rng.zipf(1.2, 3000) % 40, 0]
    bigram_counts = np.zeros((40, 40))
    word_classes = np.append(0, rng.integers(1, 6, 39))
    np.add.at(bigram_counts, ([0, *tokens[:-1]], tokens), 1)
    membership = np.eye(7)[word_classes]
    off_diagonal = bigram_counts * (1 - np.eye(40))
    profiles = (
        word_classes,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        bigram_counts.diagonal(),
    )
    best_classes = find_best_classes(
        membership.T @ bigram_counts @ membership, *(part[1:] for part in profiles)
    )
    assert list(best_classes) == [
        reference_exchange(tokens, word_classes, word, 6) for word in range(1, 40)
    ]


def test_sweep_evaluates_all_classes_for_each_eligible_word(spark, monkeypatch):
    # Accept every reassignment, even if together they lower the likelihood on this small corpus.
    monkeypatch.setattr("roadgauge.llm.class_model.likelihood", lambda counts: 0)
    texts = [
        generate_prose(n, 150, lang) for n in range(4) for lang in ("aa", "bb")
    ] + ["zz zz zz zz"]
    tokens = [token for text in texts for token in tokenize_text(text)]
    models = [
        fit_class_model(documents(spark, texts), replace(SMALL_SETTINGS, sweeps=n))
        for n in range(3)
    ]
    single_words = (
        models[0].lexicon.words[: 1 + SMALL_SETTINGS.single_words].to_pylist()
    )
    eligible_words = [
        word
        for word, n in Counter(tokens).items()
        if n >= 3 and word not in single_words
    ]
    assert set(eligible_words) - set(models[0].lexicon.words.to_pylist())
    assignments = [
        dict(model.vocabulary.select("word", "class").collect()) for model in models
    ]
    for before, after in pairwise(assignments):
        moves = {
            word: reference_exchange(tokens, before, word, SMALL_SETTINGS.classes)
            for word in eligible_words
        }
        assert before != after == before | moves


def test_sweeps_improve_likelihood(spark):
    docs_df = documents(
        spark, [generate_prose(n, 150, lang) for n in range(4) for lang in ("aa", "bb")]
    )
    initial_model, refined_model = (
        fit_class_model(docs_df, replace(SMALL_SETTINGS, sweeps=n)) for n in (0, 2)
    )
    assert likelihood(refined_model.class_bigrams) > likelihood(
        initial_model.class_bigrams
    )


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(pos_words) for pos_words in GRAMMAR * 8) for _ in range(60)
    ]
    texts += ["the walrus sees a dog minus"] * 5 + [
        "a lotus likes this fox minus a cat sees"
    ] * 5
    settings = ClassModelSettings(
        4, single_words=10, word_groups=2, exchange_steps=8, carried_words=10
    )
    vocabulary_df = fit_class_model(documents(spark, texts), settings).vocabulary
    word_to_class = dict(vocabulary_df.select("word", "class").collect())
    assert word_to_class["lotus"] != word_to_class["minus"]
    assert word_to_class["lotus"] in map(word_to_class.get, GRAMMAR[1])
    assert word_to_class["minus"] in map(word_to_class.get, GRAMMAR[2])


def test_scores_match_python_reference(shuffling_spark):
    train_texts = [
        generate_prose(n, 80, lang) for n in range(9) for lang in ("aa", "bb")
    ]
    train_texts += [*EDGE_CASE_TEXTS, "X" * 200]
    texts = [*train_texts, "never seen", generate_prose("long", 30_000, "cc")]
    model = fit_class_model(documents(shuffling_spark, train_texts), SMALL_SETTINGS)
    rows = (
        score_documents(documents(shuffling_spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )

    words = sorted({token for text in texts for token in tokenize_text(text)})
    word_to_class = dict(
        zip(words, model.unit_classes[model.lexicon.units_of(pa.array(words))])
    )
    word_to_class |= dict(model.vocabulary.select("word", "class").collect())
    train_tokens = [token for text in train_texts for token in tokenize_text(text)]
    word_counts = Counter(train_tokens)
    class_counts = Counter(map(word_to_class.get, train_tokens))
    vocab_sizes = Counter(map(word_to_class.get, word_counts))
    bigram_counts = Counter(pairwise(map(word_to_class.get, ["", *train_tokens])))
    successor_counts = Counter(prev_class for prev_class, _ in bigram_counts)

    def bigram_probability(prev_token: str, token: str) -> float:
        prev_class = word_to_class[prev_token]
        token_class = word_to_class[token]
        num_successors = max(successor_counts[prev_class], 1)
        prior = (class_counts[token_class] + 1) / (len(train_tokens) + 7)
        emission = (
            (word_counts[token] + 1)
            / (class_counts[token_class] + vocab_sizes[token_class] + 1)
            if token
            else 1
        )
        return (
            emission
            * (bigram_counts[prev_class, token_class] + num_successors * prior)
            / (class_counts[prev_class] + num_successors)
        )

    for row, text in zip(rows, texts, strict=True):
        tokens = tokenize_text(text)
        base_score = sum(
            log10((word_counts[token] + 1) / (len(train_tokens) + len(word_counts) + 1))
            for token in tokens
        )
        score = sum(
            log10(bigram_probability(*bigram)) for bigram in pairwise(["", *tokens])
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(word in word_counts for word in tokens),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-score / len(tokens)))


def test_exchange_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(pos_words) for pos_words in GRAMMAR * 8) for _ in range(60)
    ]
    settings = ClassModelSettings(
        classes=4, single_words=20, word_groups=2, exchange_steps=8
    )
    model = fit_class_model(documents(spark, texts), settings)
    word_to_class = {row.word: row["class"] for row in model.vocabulary.collect()}
    classes_per_pos = [
        {word_to_class[word] for word in pos_words} for pos_words in GRAMMAR
    ]
    assert sum(map(len, classes_per_pos)) == len(set.union(*classes_per_pos))
    assert model.transitions().sum(axis=1) == pytest.approx(1)

    held_out_df = documents(
        spark, ["the cat sees a dog likes", "cat the likes sees dog a"]
    )
    grammatical, scrambled = (
        score_documents(held_out_df, model).orderBy("doc_id").collect()
    )
    assert (
        scrambled.score < scrambled.base_score == pytest.approx(grammatical.base_score)
    )
    assert grammatical.base_score < grammatical.score


@pytest.mark.parametrize(
    ("single", "carried", "expected"),
    [(1, 5, "abc"), (4, 5, "abcd"), (1, 99, "abcdefg")],
)
def test_lexicon_breaks_frequency_ties_only_for_single_words(
    spark, single, carried, expected
):
    settings = replace(
        SMALL_SETTINGS, single_words=single, carried_words=carried, exchange_steps=1
    )
    model = fit_class_model(documents(spark, ["g f e d c c b b a a a"]), settings)
    assert model.lexicon.words.to_pylist() == ["", *expected]


def test_empty_corpus_model_scores_edge_cases_and_empty_input(spark):
    model = fit_class_model(documents(spark, []), SMALL_SETTINGS)
    docs_df = documents(spark, ["a b", "a b", "c", None], [1, 1, 1, None])
    result_df = score_documents(with_conflicting_columns(docs_df, "score"), model)
    rows = result_df.orderBy("n_tokens").collect()
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == [
        (n_tokens, 0, 0) for n_tokens in (1, 2, 3, 3)
    ]
    assert [row.perplexity for row in rows] == pytest.approx([7] * 4)
    assert_extra_columns_preserved(result_df)
    assert score_documents(documents(spark, []), model).collect() == []
