"""Tests for the corpus queries and pipeline, run against tables in a data directory."""

import hashlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadgauge.llm import queries, queries_sql
from roadgauge.llm.queries import read_corpus_table
from roadgauge.session import create_small_df
from tests.compare import assert_same_rows
from tests.conftest import get_test_data_dir
from tests.llm.test_importance import reference_resampling
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_repeats import brute_force_repeats
from tests.llm.test_simhash import reference_connected_components, plain_fingerprint
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    replace_random_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A synthetic benchmark item and a synthetic passage shared by two documents.
ITEM = generate_prose("item", 30)
PASSAGE = generate_prose("passage", 55)


def read_corpus_texts(spark, data_dir: str) -> list[str]:
    return [
        row.text
        for row in read_corpus_table(spark, data_dir).orderBy("doc_id").collect()
    ]


def create_corpus_df(spark, texts, ids=None):
    id_text_pairs = zip(ids or range(len(texts)), texts, strict=True)
    rows = [
        (doc_id, text, "aa", None, text and len(text) or None)
        for doc_id, text in id_text_pairs
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_small_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("quality_verdicts", "documents"),
        ("url_verdicts", "pages"),
        ("embedding_clusters", "embeddings"),
    ],
)
def test_result_matches_sql(spark, medium_dir, name, table):
    result = getattr(queries, name)(spark, medium_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_repeated_passages_match_brute_force(shuffling_spark, small_dir):
    texts = read_corpus_texts(shuffling_spark, small_dir)
    expected = []
    for n, (spans, kept_bytes) in enumerate(brute_force_repeats(texts, 400)):
        sizes = (
            len(texts[n].encode()),
            sum(stop - start for start, stop in spans),
            len(spans),
        )
        expected.append((n, *sizes, hashlib.sha256(kept_bytes).hexdigest()))
    rows = sorted(queries.repeated_passages(shuffling_spark, small_dir).collect())
    assert [row[:5] for row in rows] == expected
    for row, text, (spans, _) in zip(
        rows, texts, brute_force_repeats(texts, 250, 51), strict=True
    ):
        offsets = [0, *(offset for span in spans for offset in span), None]
        segments = [
            text.encode()[start:stop]
            for start, stop in zip(offsets[::2], offsets[1::2])
        ]
        assert row[5:] == (
            spans,
            "".join(segment.decode(errors="ignore") for segment in segments),
        )


def test_near_duplicate_groups_match_brute_force(shuffling_spark, small_dir):
    groups = brute_force_duplicate_groups(
        read_corpus_texts(shuffling_spark, small_dir), 3, 85
    )
    expected = [(n, *group) for n, group in enumerate(groups)]
    assert_same_rows(
        queries.near_duplicate_groups(shuffling_spark, small_dir).collect(), expected
    )


def test_simhash_groups_match_brute_force(spark, small_dir):
    fingerprints = list(map(plain_fingerprint, read_corpus_texts(spark, small_dir)))
    roots = reference_connected_components(fingerprints)
    expected = [
        (n, f"{fingerprints[n]:016x}", root, n == root) for n, root in enumerate(roots)
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir).collect(), expected)


def test_importance_resampling_matches_reference(spark, medium_dir):
    items = [
        row.text for row in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    expected = reference_resampling(read_corpus_texts(spark, medium_dir), items, 1, 10)
    result = queries.importance_draws(spark, medium_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert_same_rows(result.collect(), expected)


def test_sequences_are_densely_packed_and_shards_are_balanced(spark, medium_dir):
    lengths_df = (
        queries.packed_pieces(spark, medium_dir).groupBy("sequence_id").sum("length")
    )
    max_length, mean_length = lengths_df.agg(
        F.max("sum(length)"), F.avg("sum(length)")
    ).first()
    assert max_length <= 1024 < mean_length / 0.97
    sizes = Counter(
        row.shard for row in queries.shard_assignments(spark, medium_dir).collect()
    )
    assert (
        sorted(sizes) == list(range(40))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_reports_all_verbatim_benchmark_matches(spark, medium_dir):
    items = read_corpus_table(spark, medium_dir, "benchmark").collect()
    texts = read_corpus_texts(spark, medium_dir)
    verbatim = {
        (n, item_id)
        for n, text in enumerate(texts)
        for item_id, item in items
        if item in text
    }
    leaks_df = queries.benchmark_leaks(spark, medium_dir).select(
        "doc_id", F.explode("item_ids")
    )
    reported = set(map(tuple, leaks_df.collect()))
    assert verbatim and verbatim <= reported and len(reported) <= 1.1 * len(verbatim)


def test_models_meet_quality_thresholds_on_held_out_documents(spark, medium_dir):
    ground_truth_df = read_corpus_table(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id", "left"
    )

    def compute_held_out_rate(query, condition: str) -> float:
        held_out_df = (
            query(spark, medium_dir).filter("held_out").join(ground_truth_df, "doc_id")
        )
        return held_out_df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]

    assert compute_held_out_rate(queries.predicted_languages, "lang_pred = lang") > 0.97
    assert compute_held_out_rate(queries.toxicity_scores, "predicted = toxic") > 0.93
    assert compute_held_out_rate(queries.class_model_scores, "score > base_score") > 0.9


def test_toxicity_model_meets_recall_and_precision_thresholds(spark):
    data_dir = get_test_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scored_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    tp = confusion_matrix[1, 1]
    fn = confusion_matrix[1, 0]
    fp = confusion_matrix[0, 1]
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.9


def test_language_stage_requires_labels_and_drops_unknown_languages(spark, folder):
    known = [generate_prose(n, 8 + 9 * n) for n in range(20)]
    unknown = [generate_prose(0, 90, "dd"), "漢字仮名交じり文"]
    docs = create_corpus_df(spark, known + unknown).withColumn(
        "lang", F.expr("if(doc_id < 15, lang, null)")
    )
    rows = (
        corpus_pipeline.keep_known_languages(spark, docs, folder)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == known
    with pytest.raises(ValueError, match="no language can be learned"):
        corpus_pipeline.keep_known_languages(spark, docs.filter("lang is null"), folder)


def test_pipeline_applies_every_stage(spark, folder):
    clean = [generate_prose(n, 200) for n in range(6)]
    rejected = [
        None,
        "1 2 3",
        clean[0],
        replace_random_words(clean[1], 1, 0),
        PASSAGE,
        f"{generate_prose(9, 90)} {ITEM}",
    ]
    overlapping = [
        f"{generate_prose(7, 90)}1{PASSAGE}2",
        f"3{PASSAGE}4{generate_prose(8, 90)}",
    ]
    create_corpus_df(spark, clean + overlapping + rejected).write.parquet(
        f"{folder}/documents.parquet"
    )
    retained_df = create_corpus_df(
        spark, clean + [text.replace(PASSAGE, "") for text in overlapping]
    )
    expected = corpus_pipeline.pack_sequences(spark, retained_df, folder)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        expected.collect()
    )


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark, folder):
    at_limit = " ".join("abcde" * 10)
    over_limit = " ".join("xyz" * 17)
    passages = [at_limit, at_limit, over_limit, over_limit]
    texts = [f"before{n} {passage} {n}after" for n, passage in enumerate(passages)]
    result = corpus_pipeline.cut_repeated_passages(
        spark, create_corpus_df(spark, texts), folder
    )
    expected = [*texts[:2], "before2  2after", "before3  3after"]
    assert [row.text for row in result.orderBy("doc_id").collect()] == expected


@pytest.mark.parametrize(("number", "kept"), [(0, 7), (1, 16), (2, 21), (3, 21)])
def test_stages_preserve_schema_on_edge_case_rows(spark, folder, number, kept):
    texts = [*EDGE_CASE_TEXTS * 2, generate_prose("long", 30_000)]
    ids = [*range(10), *range(5), *[None] * 5, 99]
    docs = with_conflicting_columns(
        create_corpus_df(spark, texts, ids), "score", "kept", "kept_text", "leaks"
    )
    result = corpus_pipeline.PIPELINE_STAGES[number][1](spark, docs, folder)
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert len(rows) == kept and set(rows) <= set(docs.collect())


def test_packing_stage_includes_all_edge_case_rows(spark, folder):
    ids = [*range(10), *range(5), *[None] * 5, 99]
    docs = create_corpus_df(
        spark, [*EDGE_CASE_TEXTS * 2, generate_prose("long", 30_000)], ids
    )
    chunks = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs, "start"), folder
    )
    chunks = chunks.collect()
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(ids)
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


def test_pipeline_handles_empty_table(spark, folder):
    create_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
