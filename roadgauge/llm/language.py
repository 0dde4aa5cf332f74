"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the distinct n-grams of one to four bytes that two
lower-cased texts share, normalised so that a text's kernel with itself is 1 (Ionescu, Popescu and
Cahill, EMNLP 2014). The Nystrom method represents a text by its kernel values against a few
landmark texts, and a one-vs-rest ridge regression is fitted per language. Texts are scored in
batches by multiplying their presence matrix by an n-gram-by-language weight matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.llm.arrays import (
    HASH_MULTIPLIER,
    build_list_array,
    run_start_mask,
    get_text_buffers,
    iter_text_slices,
)
from roadgauge.llm.frames import sanitized_text, with_struct_fields, workspace
from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_BYTES = 4
# Shorter n-grams are padded with this byte, which never occurs in UTF-8.
PADDING_BYTE = 0xFF
PRODUCT_BATCH_TEXTS = 64
PRODUCT_BATCH_BYTES = 1 << 18
PRODUCT_BATCH_NGRAMS = 1 << 15


@dataclass(frozen=True)
class KernelSettings:
    """Training sample limits and regression hyperparameters."""

    examples_per_language: int = 1000
    max_examples: int = 50_000
    landmarks: int = 256
    # Longer texts are used as landmarks only if a language has too few shorter ones. Their n-grams
    # are sampled from the whole text, up to the maximum that a text of this size can contain.
    landmark_bytes: int = 8192
    ridge: float = 0.01
    # Inverse softmax temperature: scales the regression outputs, near 0 and 1, before scoring.
    sharpness: float = 8.0
    # A text whose best output is below this scores under 0.5, even with no competing language.
    least_output: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. ``weights`` has a row per sorted landmark n-gram and a column per language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    least_output: float = 0.0


@dataclass(frozen=True)
class _PresenceMatrix:
    """A sparse binary matrix of n-grams by landmarks, with ones at ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def __getitem__(self, row_mask: np.ndarray) -> np.ndarray:
        """Return the rows selected by a boolean mask as a dense matrix."""
        dense = np.zeros((row_mask.sum(), self.shape[1]), np.float32)
        entry_mask = row_mask[self.rows]
        dense[
            row_mask.cumsum()[self.rows[entry_mask]] - 1, self.columns[entry_mask]
        ] = 1
        return dense

    def scale(self) -> np.ndarray:
        """Return the factors that normalise each landmark to unit L2 norm."""
        return np.bincount(self.columns) ** -0.5

    def kernels(self) -> np.ndarray:
        """Return the pairwise kernel matrix of the landmarks."""
        block_ids = np.arange(self.shape[0]) // PRODUCT_BATCH_NGRAMS
        blocks = (self[block_ids == block_id] for block_id in range(block_ids[-1] + 1))
        return sum(block.T @ block for block in blocks) * np.outer(
            self.scale(), self.scale()
        )


def fit_language_model(
    docs: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a sample limited by ``settings``.

    The sample is balanced across languages and selected by text hash, so duplicates count once.
    Rows with a null language or without a letter are ignored.
    """
    with workspace(docs.sparkSession):
        sample = _sample_training_texts(docs, settings)
        languages = sorted(
            lang for (lang,) in sample.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                (), np.zeros(0, np.uint32), np.zeros((0, 0), np.float32)
            )

        grams, presence = _select_landmarks(
            sample, max(settings.landmarks, len(languages)), settings
        )
        partial_sums = sample.mapInArrow(
            partial(_accumulate_normal_equations, grams, presence, languages),
            "cell long, value double",
        )
        sums = (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )

    scale = presence.scale()
    gram_matrix, targets = np.hsplit(
        sums["value"].to_numpy().reshape(len(scale), -1), [len(scale)]
    )
    alphas = np.linalg.lstsq(
        gram_matrix + settings.ridge * presence.kernels(), targets, rcond=1e-12
    )[0]
    weights = np.zeros((len(grams), len(languages)))
    landmark_weights = settings.sharpness * scale[:, None] * alphas
    np.add.at(weights, presence.rows, landmark_weights[presence.columns])
    min_logit = settings.sharpness * settings.least_output
    return LanguageModel(tuple(languages), grams, weights.astype(np.float32), min_logit)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, both computed from the row's full text only.

    A text that is null or has no letter gets ``und`` with score 0, as does every text if the model
    has no languages. Ties are broken alphabetically. The score is low if another language is
    equally likely, or if the text resembles no known language. A task holds a whole text in memory
    and needs about 50 times its size.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        logits = presence_product(texts, model.grams, model.weights)
        max_logits = logits.max(axis=1)
        softmax_denominator = np.exp(logits - max_logits[:, None]).sum(axis=1)
        scores = 1 / np.maximum(
            softmax_denominator, 1 + np.exp(model.least_output - max_logits)
        )
        labels = pa.array(model.languages).take(logits.argmax(axis=1))
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.languages:
        prediction = F.when(has_letter(), predict(sanitized_text())).otherwise(
            prediction
        )
    return with_struct_fields(docs, prediction)


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct byte n-grams as parallel arrays of text index and 32-bit code."""
    data, offsets = get_text_buffers(pc.utf8_lower(texts))
    pad_width = MAX_NGRAM_BYTES - 1
    padded = np.insert(data, np.repeat(offsets[1:], pad_width), PADDING_BYTE)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets) + pad_width)[
        :-pad_width
    ]
    codes = np.sort(
        text_indices << 32 | np.ndarray(len(text_indices), ">u4", padded, strides=(1,))
    )

    # Sorting the longest n-grams also sorts their prefixes.
    ngrams = []
    for dropped_bytes in range(MAX_NGRAM_BYTES):
        last_byte_mask = PADDING_BYTE << 8 * dropped_bytes
        codes = codes[run_start_mask(codes)]
        ngrams.append(codes[_is_within_text(codes, dropped_bytes)])
        codes |= last_byte_mask
    ngrams = np.concatenate(ngrams)
    return ngrams >> 32, ngrams.astype(np.uint32)


def presence_product(
    texts: pa.Array, grams: np.ndarray, matrix: np.ndarray | _PresenceMatrix
) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by a matrix with one row per n-gram."""
    product = np.zeros((len(texts), matrix.shape[1]))
    for batch in iter_text_slices(texts, PRODUCT_BATCH_BYTES, PRODUCT_BATCH_TEXTS):
        text_indices, codes = extract_ngrams(texts[batch])
        ngram_counts = np.bincount(text_indices, minlength=batch.stop - batch.start)
        rows = np.searchsorted(grams[:-1], codes)
        in_vocab = grams[rows] == codes
        text_indices = text_indices[in_vocab]
        rows = rows[in_vocab]

        row_mask = np.zeros(len(grams), bool)
        row_mask[rows] = True
        presence = np.zeros((len(ngram_counts), row_mask.sum()), np.float32)
        presence[text_indices, row_mask.cumsum()[rows] - 1] = 1
        product[batch] = (
            presence @ matrix[row_mask] / np.sqrt(np.maximum(ngram_counts, 1))[:, None]
        )
    return product


def _is_within_text(codes: np.ndarray, dropped_bytes: int) -> np.ndarray:
    """Check that each code, minus its last ``dropped_bytes``, neither starts nor ends in padding."""
    return (codes >> 24 & 0xFF != PADDING_BYTE) & (
        codes >> 8 * dropped_bytes & 0xFF != PADDING_BYTE
    )


def has_letter() -> Column:
    """Return whether ``text`` contains a letter of any script."""
    return F.col("text").rlike(r"\p{L}")


def _sample_training_texts(docs: DataFrame, settings: KernelSettings) -> DataFrame:
    """Sample the distinct texts with the lowest hashes, round-robin across languages."""
    labelled = docs.filter(F.col("lang").isNotNull() & has_letter()).select(
        "lang", sanitized_text(), F.xxhash64(F.lit(settings.seed), "text").alias("draw")
    )
    hashes = materialize(labelled.select("lang", "draw").distinct())
    with_counts = lookup_join(
        hashes, materialize(hashes.groupBy("lang").count()), ["lang"], ["draw"]
    )
    # Hashes are uniform, so only those with a low expected rank can be among a language's lowest.
    # Filtering on it first keeps each window partition small, however large the language is.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_keys = materialize(
        with_counts.filter(expected_rank <= 1.2 * settings.examples_per_language + 50)
        .withColumn("turn", rank)
        .filter(F.col("turn") <= settings.examples_per_language)
        .orderBy("turn", "lang")
        .limit(settings.max_examples)
    )
    return materialize(
        labelled.join(F.broadcast(sampled_keys), ["lang", "draw"], "semi").distinct()
    )


def _select_landmarks(
    sample: DataFrame, count: int, settings: KernelSettings
) -> tuple[np.ndarray, _PresenceMatrix]:
    """Select ``count`` landmarks round-robin by language; return sorted n-grams and presence matrix.

    No text is collected to the driver, only up to ``MAX_NGRAM_BYTES * landmark_bytes`` codes each.
    """
    max_ngrams = MAX_NGRAM_BYTES * settings.landmark_bytes

    @F.arrow_udf("array<int>")
    def sample_ngrams(texts: pa.Array) -> pa.Array:
        ngram_sets = (extract_ngrams(texts[i : i + 1])[1] for i in range(len(texts)))
        sampled = [
            codes[np.argsort(codes.astype(np.uint64) * HASH_MULTIPLIER)[:max_ngrams]]
            for codes in ngram_sets
        ]
        return build_list_array(
            np.concatenate(sampled).view(np.int32), np.array(list(map(len, sampled)))
        )

    clamped_length = F.greatest(F.octet_length("text"), F.lit(settings.landmark_bytes))
    rank = (
        F.row_number()
        .over(Window.partitionBy("lang").orderBy(clamped_length, "draw"))
        .alias("turn")
    )
    landmark_keys = (
        sample.select("lang", "draw", rank).orderBy("turn", "lang").limit(count)
    )
    texts = sample.join(F.broadcast(landmark_keys), ["lang", "draw"])
    landmarks = texts.select(
        "turn", "lang", sample_ngrams("text").alias("grams")
    ).toArrow()
    ngram_lists = landmarks.sort_by([("turn", "ascending"), ("lang", "ascending")])[
        "grams"
    ].combine_chunks()
    grams, rows = np.unique(
        ngram_lists.flatten().to_numpy().view(np.uint32), return_inverse=True
    )
    columns = ngram_lists.value_parent_indices().to_numpy().astype(np.int32)
    return grams, _PresenceMatrix(
        rows.astype(np.int32), columns, (len(grams), len(ngram_lists))
    )


def _accumulate_normal_equations(
    grams: np.ndarray,
    presence: _PresenceMatrix,
    languages: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sum of [K'K | K'Y], where K is the text-landmark kernel matrix."""
    scale = presence.scale()
    sums = np.zeros((len(scale), len(scale) + len(languages)))
    for batch in batches:
        kernels = presence_product(batch["text"], grams, presence) * scale
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        sums += kernels.T @ np.hstack([kernels, targets])
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})
