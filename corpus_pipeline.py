"""Five-stage ``roadgauge.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.llm.decontamination import drop_contaminated
from roadgauge.llm.language import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    identify_languages,
)
from roadgauge.llm.near_duplicates import NearDuplicateSettings, drop_near_duplicates
from roadgauge.llm.packing import pack_documents
from roadgauge.llm.queries import read_corpus_table
from roadgauge.llm.repeats import PASSAGE_BYTES, PASSAGE_WORDS, remove_repeats
from roadgauge.sources.scratch import materialize, scratch_scope

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. Raises ``ValueError`` if the corpus contains
    words but no ``lang`` labels to train on.
    """
    model = fit_language_model(docs)
    if not model.languages and not docs.filter(has_letter()).isEmpty():
        raise ValueError(
            "no document has both words and a lang, so no language can be learned"
        )
    nested_df = docs.select("text", F.struct("*").alias("row"))
    predictions_df = identify_languages(nested_df, model)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_known).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster."""
    return drop_near_duplicates(
        docs, NearDuplicateSettings(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and drop documents left blank as a result.

    Documents with no repeated passages, including null texts, pass through unchanged.
    """
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    is_unchanged = F.size("removed_spans") == 0
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        remove_repeats(nested_df, PASSAGE_BYTES, min_words=PASSAGE_WORDS)
        .filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
        .select(
            F.inline(F.array(F.when(is_unchanged, F.col("row")).otherwise(updated_row)))
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    All other documents, including null and empty texts, pass through unchanged. Duplicate rows are
    either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence segments with their token ids, treating null text as empty."""
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage as Parquet on shared storage."""
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_corpus_table(spark, sf_dir)
    with scratch_scope(spark) as retain:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain(final_stage(spark, docs, sf_dir))
