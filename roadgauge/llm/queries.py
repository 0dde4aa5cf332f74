"""Queries that run each corpus operator on the full tables in a data directory.

The directory contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as
``<table>.parquet``. Results are compact and include counts and digests so runs can be compared.
Queries that train a model hold out one fold of the documents to measure its accuracy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.llm.class_model import fit_class_model, score_documents
from roadgauge.llm.clustering import cluster_vectors
from roadgauge.llm.decontamination import find_leaks
from roadgauge.llm.frames import ROW_KEY, attach
from roadgauge.llm.importance import ResamplingSettings, importance_resample
from roadgauge.llm.language import fit_language_model, identify_languages
from roadgauge.llm.near_duplicates import NearDuplicateSettings, group_near_duplicates
from roadgauge.llm.packing import pack_documents
from roadgauge.llm.quality import clean_documents
from roadgauge.llm.repeats import (
    PASSAGE_BYTES,
    PASSAGE_WORDS,
    remove_spans,
    find_repeats,
)
from roadgauge.llm.sharding import interleave_shards
from roadgauge.llm.simhash import SimHashSettings, group_by_simhash
from roadgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from roadgauge.llm.urls import build_rule_index, classify_urls
from roadgauge.session import create_small_df
from roadgauge.sources.tables import table_path

SHARDS = 40
# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is in repeated 400-byte substrings, and what remains.

    Most 50-word passages are shorter than 400 bytes, so ``removed_spans`` and the cleaned ``text``
    use a broader rule: every repeated passage of more than 50 words or at least 250 bytes.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    windows = find_repeats(docs, 400).withColumnRenamed("removed_spans", "window_spans")
    passages = find_repeats(docs, PASSAGE_BYTES, min_words=PASSAGE_WORDS)
    window_cols = remove_spans("window_spans")
    passage_cols = remove_spans("removed_spans")
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return attach(docs, passages.join(windows, list(ROW_KEY), "left")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length(window_cols["kept_bytes"])).alias("n_removed"),
        F.size(window_cols["removed_spans"]).cast("long").alias("n_spans"),
        F.sha2(window_cols["kept_bytes"], 256).alias("kept_sha256"),
        passage_cols["removed_spans"].alias("removed_spans"),
        passage_cols["kept_text"].alias("text"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, line-cleaning metrics and quality filter result."""
    return clean_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        F.size("failed_lines").cast("long").alias("n_failed_lines"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(7, 2))
    model = fit_class_model(docs.filter("not held_out"))
    return score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(int(model.class_bigrams.sum())).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = fit_language_model(docs.filter("not held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with balanced row counts, stratified by source."""
    text = F.coalesce("text", F.lit(""))
    return interleave_shards(read_corpus_table(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched item IDs and minimum distance."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.distance").alias("least_distance"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share 85% of their three-word shingles."""
    settings = NearDuplicateSettings(shingle_words=3, threshold=0.85)
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir), settings)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), build_rule_index(rules)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, training on 4/5 of the labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "terms",
        "neighbours",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by SimHash of three-word shingles, linking those within Hamming distance 3."""
    settings = SimHashSettings(shingle_words=3, max_distance=3)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_by_simhash(read_corpus_table(spark, data_dir), settings).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to one of 16 clusters and report cluster inertia."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    clustering = cluster_vectors(vectors)
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return clustering.members_with("cluster_inertia", digest).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        F.lit(clustering.inertia()).cast("long").alias("inertia"),
        "centroid_sha256",
    )


def importance_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark and rank the 10% that are sampled."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    resampled = importance_resample(
        docs, target, ResamplingSettings(share=0.1, longest_run=1)
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
