"""Test string kernel regression against a dense NumPy reference and check held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadgauge.llm.language import (
    KernelSettings,
    fit_language_model,
    identify_languages,
    extract_ngrams,
)
from roadgauge.session import create_small_df
from tests.llm.texts import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)

EXAMPLES = [
    (generate_prose(n, 10 + 9 * n, lang), lang) for lang in SYLLABLES for n in range(8)
]


def create_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


def grams_of(text: str) -> set[bytes]:
    data = text.lower().encode()
    return {
        data[i : i + size] for size in range(1, 5) for i in range(len(data) - size + 1)
    }


def reference_kernel(left: list[str], right: list[str]) -> np.ndarray:
    left_ngrams = list(map(grams_of, left))
    right_ngrams = list(map(grams_of, right))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


@settings(deadline=None)
@given(st.lists(st.text("aB é\x00😀"), min_size=1))
def test_extracts_distinct_ngrams_per_text(texts):
    text_indices, codes = extract_ngrams(pa.array(texts))
    actual = [
        (i, int(code).to_bytes(4).rstrip(b"\xff"))
        for i, code in zip(text_indices, codes)
    ]
    expected = [(n, ngram) for n, text in enumerate(texts) for ngram in grams_of(text)]
    assert sorted(actual) == sorted(expected)


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    texts = [
        generate_prose("new", 6, "aa") + generate_prose("new", 5, lang)
        for lang in SYLLABLES
    ]
    model = fit_language_model(create_labelled_df(spark, EXAMPLES))
    rows = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )

    examples = [text for text, _ in EXAMPLES]
    targets = np.array(
        [[lang == name for name in SYLLABLES] for _, lang in EXAMPLES], float
    )
    alphas = np.linalg.solve(
        reference_kernel(examples, examples) + 0.01 * np.eye(len(examples)), targets
    )
    exp_scores = np.exp(8 * reference_kernel(texts, examples) @ alphas)
    assert [row.lang_pred for row in rows] == [
        list(SYLLABLES)[n] for n in exp_scores.argmax(axis=1)
    ]
    normalizers = np.maximum(exp_scores.sum(1), exp_scores.max(1) + np.exp(8 * 0.1))
    assert [row.score for row in rows] == pytest.approx(
        exp_scores.max(1) / normalizers, abs=1e-4
    )


def test_classifies_held_out_texts_with_few_landmarks_and_marks_non_text_undetermined(
    spark,
):
    training_rows = [
        *EXAMPLES,
        *EXAMPLES,
        (None, "aa"),
        ("123", "zz"),
        ("unlabelled", None),
    ]
    kernel_settings = KernelSettings(examples_per_language=6, landmarks=8)
    model = fit_language_model(
        create_labelled_df(spark, training_rows), kernel_settings
    )
    expected = {
        generate_prose("new", size, lang): lang
        for lang in SYLLABLES
        for size in (4, 90, 50_000)
    }
    expected |= {None: "und", "": "und", "12 + 3 😀": "und"}
    docs = documents(spark, list(expected) * 2, [None, 7] * len(expected))
    result = identify_languages(with_conflicting_columns(docs, "score"), model)
    rows = result.collect()
    assert model.languages == tuple(SYLLABLES)
    assert len(rows) == 2 * len(expected)
    assert {row.text: row.lang_pred for row in rows} == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert_extra_columns_preserved(result)
    assert (
        identify_languages(documents(spark, ["漢字仮名交じり文"]), model).first().score
        < 0.5
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_landmark_size_is_bounded_for_long_examples(spark):
    training_rows = [
        (generate_prose(n, 30_000, lang), lang) for lang in SYLLABLES for n in range(3)
    ]
    kernel_settings = KernelSettings(landmarks=len(SYLLABLES), landmark_bytes=16)
    model = fit_language_model(
        create_labelled_df(spark, training_rows), kernel_settings
    )
    assert len(model.grams) <= len(SYLLABLES) * 4 * 16
    docs = documents(spark, [generate_prose("new", 500, lang) for lang in SYLLABLES])
    rows = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == list(SYLLABLES)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(create_labelled_df(spark, []))
    row = identify_languages(documents(spark, ["words"]), model).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_breaks_language_ties_alphabetically(spark):
    model = fit_language_model(
        create_labelled_df(spark, [("same words", "zz"), ("same words", "bb")])
    )
    row = identify_languages(documents(spark, ["same words"]), model).first()
    assert (row.lang_pred, row.score) == ("bb", 0.5)
