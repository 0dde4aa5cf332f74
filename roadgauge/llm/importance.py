"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's *log ratio* compares its relative frequency in the
target with that in the corpus, and a document's *weight* is the sum of its features' log ratios.
Adding Gumbel noise and taking the top scores samples documents without replacement, in proportion
to their importance. All values are integer thousandths, so sums do not depend on evaluation order.

Each text is tokenized once, and only its bucket histogram is stored. Only the two histograms of
``buckets`` counts are collected to the driver, and the sample is ranked over range partitions.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from roadgauge.llm.arrays import build_list_array, lengths_to_offsets, split_batches
from roadgauge.llm.frames import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    attach,
    row_key_columns,
    sum_counts,
    sanitized_text,
    workspace,
)
from roadgauge.operators.ordering import add_row_numbers
from roadgauge.sources.scratch import materialize

# Words are delimited by ASCII characters other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
THOUSANDTHS = 1000
# The tokenizer needs about 100 bytes per character, so long texts are processed in chunks.
PIECE_CHARACTERS = 1 << 15

_HISTOGRAM = "n_words long, n_features long, buckets array<int>, counts array<long>"


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for feature hashing, document eligibility and the sampling fraction (``share``)."""

    share: float = 0.1
    min_words: int = 20
    # Maximum n-gram length; features are all n-grams of one to this many words.
    longest_run: int = 2
    buckets: int = 10_000
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError(f"the share must lie between 0 and 1, not {self.share}")
        if self.longest_run < 1 or not 1 <= self.buckets <= 1 << 24:
            raise ValueError("a run needs a word, and there may be 1 to 2**24 buckets")

    def draws(self, n_eligible: int) -> int:
        """Return the sample size, rounded down, treating ``share`` as an exact decimal."""
        return int(Fraction(str(self.share)) * n_eligible)


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight``, ``score`` and the ``rank`` of sampled documents.

    ``target`` needs only ``text``. A-Z are lower-cased. Ranks start at 1 in descending score order,
    with ties broken by the smaller id, and are null for documents that are not sampled. A null or
    empty text has no features and weight 0. An empty target is treated as uniform over the buckets.

    Every row counts towards its table's histogram, but rows with the same id and text are sampled
    as one document and share a rank. The noise is derived from the id, so a row with a null id has
    no score and is never sampled. A task holds a whole text in memory, plus about 30 bytes per
    feature.
    """
    with workspace(docs.sparkSession) as persist_result:
        histograms = materialize(
            compute_bucket_histograms(
                docs.select(*row_key_columns(), sanitized_text()), settings
            )
        )
        target_counts = _sum_histograms(
            compute_bucket_histograms(target.select(sanitized_text()), settings),
            settings,
        )
        weight = _log_importance_weight(
            compute_log_ratios(_sum_histograms(histograms, settings), target_counts)
        ).alias("weight")
        weighted = histograms.select(
            *ROW_KEY, "n_words", "n_features", weight
        ).distinct()
        scored = materialize(
            weighted.withColumn("score", F.col("weight") + _noise(settings.seed))
        )

        is_eligible = (F.col("n_words") >= settings.min_words) & F.isnotnull("score")
        eligible = scored.filter(is_eligible).withColumn("loss", -F.col("score"))
        numbered = add_row_numbers(eligible, ["loss", *ROW_KEY], "place")
        rank = F.when(
            F.col("place") < settings.draws(eligible.count()), F.col("place") + 1
        )
        ranked = numbered.select(*scored.columns, rank.alias("rank"))
        results = persist_result(
            ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
        )
    return attach(docs, results)


def compute_bucket_histograms(
    texts: DataFrame, settings: ResamplingSettings = ResamplingSettings()
) -> DataFrame:
    """Replace the non-null ``text`` column with word and feature counts and a sparse histogram."""
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, {_HISTOGRAM}" if passthrough_ddl else _HISTOGRAM
    return texts.mapInArrow(partial(_count_features, settings), schema)


def compute_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's add-one smoothed target-to-corpus log frequency ratio, in thousandths."""
    corpus_size, target_size = (
        float(counts.sum() + len(counts)) for counts in (corpus, target)
    )
    ratios = (target + 1.0) * corpus_size / ((corpus + 1.0) * target_size)
    return np.floor(THOUSANDTHS * np.log(ratios)).astype(np.int64)


def _count_features(
    settings: ResamplingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = Split(Regex(SEPARATORS), behavior="removed")
    for batch in split_batches(batches):
        texts = pc.ascii_lower(batch["text"]).to_pylist()
        hashed = [_hash_ngrams(text, tokenizer, settings.longest_run) for text in texts]
        word_counts, hashes = zip(*hashed, strict=True)
        feature_counts = list(map(len, hashes))
        text_indices = np.repeat(np.arange(len(texts)), feature_counts)
        packed_keys = text_indices << 32 | np.concatenate(hashes) % settings.buckets
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        buckets_per_text = np.bincount(packed_keys >> 32, minlength=len(texts))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.column_names if name != "text"},
                "n_words": word_counts,
                "n_features": feature_counts,
                "buckets": build_list_array(
                    packed_keys.astype(np.int32), buckets_per_text
                ),
                "counts": build_list_array(counts, buckets_per_text),
            }
        )


def _hash_ngrams(
    text: str, tokenizer: Split, longest_run: int
) -> tuple[int, np.ndarray]:
    """Return the text's word count and the CRC-32 of each n-gram of up to ``longest_run`` words."""
    n_words = 0
    hashes = [np.zeros(0, np.uint32)]
    prev_words = []
    for chunk in _chunk_text(text):
        words = [
            chunk[start:stop] for _, (start, stop) in tokenizer.pre_tokenize_str(chunk)
        ]
        ngrams = []
        for length in range(1, longest_run + 1):
            tokens = prev_words[max(len(prev_words) - length + 1, 0) :] + words
            ngrams.append(
                map(" ".join, zip(*(tokens[offset:] for offset in range(length))))
            )
        hashes.append(
            np.fromiter(map(zlib.crc32, map(str.encode, chain(*ngrams))), np.uint32)
        )
        n_words = n_words + len(words)
        prev_words = tokens[-longest_run:]
    return n_words, np.concatenate(hashes)


def _chunk_text(text: str) -> Iterator[str]:
    """Split a text at the first separator after every ``PIECE_CHARACTERS`` characters."""
    separator, start = re.compile(SEPARATORS), 0
    while start < len(text):
        boundary = separator.search(text, start + PIECE_CHARACTERS)
        stop = boundary.start() if boundary else len(text)
        yield text[start:stop]
        start = stop


def _sum_histograms(histograms: DataFrame, settings: ResamplingSettings) -> np.ndarray:
    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        buckets, counts = (column.flatten().to_numpy() for column in batch.columns)
        return np.bincount(buckets, counts, settings.buckets).astype(np.int64)

    return sum_counts(
        histograms.select("buckets", "counts"), sum_batch, (settings.buckets,)
    )


def _log_importance_weight(log_ratios: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def sum_log_ratios(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        prefix_sums = lengths_to_offsets(
            log_ratios[buckets.flatten().to_numpy()] * counts.flatten().to_numpy()
        )
        return pa.array(
            np.diff(prefix_sums[lengths_to_offsets(buckets.value_lengths().to_numpy())])
        )

    return sum_log_ratios("buckets", "counts")


def _noise(seed: int) -> Column:
    """Return Gumbel noise in thousandths from the SHA-256 of ``<seed>:<doc_id>``; null if no id."""
    hash_key = F.concat(
        F.lit(f"{seed}:"), F.nullif("doc", F.lit(NULL_ID_SENTINEL)).cast("string")
    )
    hash_value = F.conv(F.substring(F.sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-THOUSANDTHS * F.ln(-F.ln((hash_value + 0.5) / 2.0**32)))
