"""A class-based bigram language model (Brown et al., Computational Linguistics 18, 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Classes are fitted with the exchange algorithm. A coarse pass clusters the most frequent words
individually and all other words in buckets by length and suffix. Refinement sweeps over the full
vocabulary then reassign each bucketed word based on its own contexts. Unseen and very rare words
keep the class of their suffix bucket.

Counts and classes for the full vocabulary stay in a DataFrame. Frequent words are shipped with each
task and only the remaining words are joined, which avoids skewed join keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgauge.llm.arrays import (
    HASH_MULTIPLIER,
    build_list_array,
    lengths_to_offsets,
    run_start_mask,
    split_batches,
    split_words,
    strings_from_buffers,
    get_text_buffers,
)
from roadgauge.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    attach,
    row_key_columns,
    sum_counts,
    sanitized_text,
    workspace,
)
from roadgauge.llm.word_classes import (
    BOUNDARY_CLASS,
    CELL_DTYPE,
    encode_context_cells,
    exchange_classes,
    likelihood,
    propose_moves,
)
from roadgauge.operators.joins import lookup_join
from roadgauge.sources.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
MAX_LEXICON_WORD_BYTES = 64
COUNT_BATCH_BYTES = 8 << 20
# If applying all of a sweep's moves lowers the likelihood, retry with a 1-in-N sample of them.
SUBSAMPLING_FACTORS = (1, 2, 8)


@dataclass(frozen=True)
class ClassModelSettings:
    """Model size and clustering parameters."""

    classes: int = 64
    # Coarse pass: number of top words clustered individually, and of suffix buckets for the rest.
    single_words: int = 4096
    word_groups: int = 512
    exchange_steps: int = 10
    # Each sweep considers all bucketed words that occur at least min_count times, with no limit.
    sweeps: int = 1
    min_count: int = 3
    # Maximum number of word counts shipped with each task. Does not affect classes or scores.
    carried_words: int = 1 << 18


@dataclass(frozen=True)
class Lexicon:
    """The end token followed by the most frequent words in descending order, with their counts."""

    words: pa.Array
    counts: np.ndarray
    settings: ClassModelSettings

    @property
    def units(self) -> int:
        """The number of clustering units: the end token, individual words and suffix buckets."""
        return 1 + self.settings.single_words + self.settings.word_groups

    def units_of(self, words: pa.Array) -> np.ndarray:
        """Map each word to its clustering unit: its rank if frequent, else its suffix bucket."""
        top_words = self.words[: 1 + self.settings.single_words]
        ranks = pc.index_in(words, top_words).fill_null(-1).to_numpy()
        data, offsets = get_text_buffers(words)
        data = np.append(data, np.uint8(0))
        lengths = np.diff(offsets)
        second_last = (lengths > 1) * data.take(offsets[1:] - 2, mode="clip").astype(
            np.int64
        )
        suffix = 256 * second_last + data[offsets[1:] - 1]
        key = (suffix * 8 + np.minimum(lengths // 3, 7)).astype(np.uint64)
        buckets = (key * HASH_MULTIPLIER >> np.uint64(32)).astype(
            np.int64
        ) % self.settings.word_groups
        return np.where(ranks >= 0, ranks, 1 + self.settings.single_words + buckets)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model whose ``vocabulary`` holds each token's ``word``, ``count`` and ``class``.

    ``carried_classes`` holds the classes of the lexicon words. ``unit_classes`` is the fallback for
    out-of-vocabulary words.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    carried_classes: np.ndarray
    unit_classes: np.ndarray
    class_bigrams: np.ndarray
    class_types: np.ndarray

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), using Witten-Bell interpolation with class unigrams."""
        counts = self.class_bigrams
        unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
        n_successors = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
        return (counts + n_successors * unigram_probs) / (
            counts.sum(axis=1, keepdims=True) + n_successors
        )

    def emission_totals(self) -> np.ndarray:
        """Return the add-one denominators of P(word | class), allowing one unknown word per class."""
        totals = self.class_bigrams.sum(axis=0) + self.class_types + 1
        totals[0] = self.lexicon.counts[BOUNDARY_CLASS] + 1
        return totals


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Count all words and bigrams, and cluster the words with the exchange algorithm.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per row.
    A null text yields only the end token, and duplicate rows are counted each time. Empty input
    gives a model with an empty vocabulary and uniform class probabilities.
    """
    texts = docs.select(sanitized_text())
    with workspace(docs.sparkSession) as persist_result:
        partial_counts = texts.mapInArrow(_count_words, "word string, count long")
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        lexicon = _build_lexicon(word_counts, settings)
        encoded = _encode_texts(texts, lexicon)
        model = _fit_coarse_model(encoded, word_counts, lexicon)
        for _ in range(settings.sweeps):
            model = _refine_rare_word_classes(encoded, model)
        vocabulary = persist_result(model.vocabulary.drop("moved"))
    class_sizes = dict(vocabulary.groupBy("class").count().collect())
    type_counts = np.array(
        [class_sizes.get(class_id, 0) for class_id in range(settings.classes + 1)]
    )
    return replace(model, vocabulary=vocabulary, class_types=type_counts)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Add each text's log10 probability as ``score``, and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
    probability under an add-one unigram model. A null or empty text is scored as just the end token.
    Each row is scored on its own text, even if its id is null or duplicated. A task loads each text
    in full and needs about 20 times its size in memory.
    """
    n_tokens = model.class_bigrams.sum()
    n_types = model.class_types.sum()
    log_weights = np.log10(model.transitions() / model.emission_totals())
    score_batches = partial(
        _sum_scores, _Classifier.of(model), model.lexicon.counts, log_weights
    )
    with workspace(docs.sparkSession) as persist_result:
        encoded = _encode_texts(
            docs.select(*row_key_columns(), sanitized_text()), model.lexicon
        )
        joined = _join_rare_words(encoded, model.vocabulary).select(
            *ROW_KEY, "codes", "joined"
        )
        sums = joined.mapInArrow(
            score_batches,
            f"{ROW_KEY_SCHEMA}, n_tokens long, n_known long, by_count double, score double",
        )
        scores = sums.select(
            *ROW_KEY,
            "n_tokens",
            "n_known",
            (
                F.col("by_count") - F.col("n_tokens") * log10(n_tokens + n_types + 1)
            ).alias("base_score"),
            "score",
            F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )
        scores = persist_result(scores.dropDuplicates(list(ROW_KEY)))
    return attach(docs, scores)


class _Tokens(NamedTuple):
    """A batch's flattened tokens. Each code is a lexicon rank, or a negated unit id for rare words."""

    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Tokens":
        data, offsets = get_text_buffers(batch["codes"])
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets) // 4)
        return cls(data.view("<i4"), doc_indices, len(batch))

    def translated(self, by_rank: np.ndarray, by_unit: np.ndarray) -> np.ndarray:
        """Look up each token in ``by_rank``, or in ``by_unit`` if its code is negative."""
        return np.concatenate([by_rank, by_unit[:0:-1]])[self.codes]

    def places(self) -> np.ndarray:
        """Return each token's position in the output of :meth:`stream`."""
        return np.arange(1, len(self.codes) + 1) + self.owners

    def stream(self, values: np.ndarray) -> np.ndarray:
        """Return the token values with a boundary marker before the first text and after each text."""
        stream = np.full(len(self.codes) + self.texts + 1, BOUNDARY_CLASS, np.int64)
        stream[self.places()] = values
        return stream


class _Classifier(NamedTuple):
    """Class lookup tables shipped with each task."""

    carried_classes: np.ndarray
    unit_classes: np.ndarray

    @classmethod
    def of(cls, model: ClassModel) -> "_Classifier":
        return cls(model.carried_classes, model.unit_classes)

    def classify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield (batch, tokens, classes) for each sub-batch. Joined classes take precedence."""
        for batch in split_batches(batches, COUNT_BATCH_BYTES, "codes"):
            tokens = _Tokens.of(batch)
            classes = tokens.translated(*self)
            rare_indices = np.flatnonzero(tokens.codes < 0)
            starts = np.searchsorted(
                tokens.owners[rare_indices], pc.list_parent_indices(batch["joined"])
            )
            positions, joined_classes, _ = map(
                np.asarray, batch["joined"].flatten().flatten()
            )
            classes[rare_indices[starts + positions]] = joined_classes
            yield batch, tokens, classes


def _fit_coarse_model(
    encoded: DataFrame, word_counts: DataFrame, lexicon: Lexicon
) -> ClassModel:
    """Fit the initial model by clustering the frequent words and the suffix buckets."""
    settings = lexicon.settings
    schema = "left int, right int, count long"
    count_fn = partial(_count_bigrams, lexicon.units_of(lexicon.words), lexicon.units)
    pairs = (
        encoded.select("codes").mapInArrow(count_fn, schema).groupBy("left", "right")
    )
    bigrams = pairs.agg(F.sum("count").alias("count"))
    classes, counts = exchange_classes(
        bigrams, lexicon.units, settings.classes, settings.exchange_steps
    )

    @F.arrow_udf("long")
    def lookup_class(words: pa.Array) -> pa.Array:
        return pa.array(classes[lexicon.units_of(words)])

    vocabulary = word_counts.withColumns(
        {"class": lookup_class("word"), "moved": F.lit(False)}
    )
    lexicon_classes = classes[lexicon.units_of(lexicon.words)]
    return ClassModel(
        vocabulary, lexicon, lexicon_classes, classes, counts, np.zeros(len(counts))
    )


def _refine_rare_word_classes(encoded: DataFrame, model: ClassModel) -> ClassModel:
    """Run one exchange sweep, evaluating each bucketed word against every class."""
    settings = model.lexicon.settings
    shape = model.class_bigrams.shape
    contexts = _join_rare_words(encoded, model.vocabulary.filter("moved")).mapInArrow(
        partial(_count_class_contexts, _Classifier.of(model), model.lexicon),
        "word string, class long, cells binary",
    )
    moves = materialize(
        propose_moves(contexts, model.class_bigrams, settings.min_count)
    )
    for factor in () if moves.isEmpty() else SUBSAMPLING_FACTORS:
        sampled_moves = moves.filter(F.xxhash64("word") % factor == 0)
        updates = {
            "class": F.coalesce("move", "class"),
            "moved": F.expr("moved or move > 0"),
        }
        vocabulary = model.vocabulary.join(sampled_moves, "word", "left").withColumns(
            updates
        )
        vocabulary = materialize(vocabulary.drop("move"))
        lexicon_classes = _collect_lexicon_rows(vocabulary, settings)[
            "class"
        ].to_numpy()
        counts = sum_counts(
            _join_rare_words(encoded, vocabulary.filter("moved")).select(
                "codes", "joined"
            ),
            partial(
                _count_class_bigrams,
                _Classifier(lexicon_classes, model.unit_classes),
                shape,
            ),
            shape,
        ).astype(float)
        if likelihood(counts) >= likelihood(model.class_bigrams):
            return replace(
                model,
                vocabulary=vocabulary,
                carried_classes=lexicon_classes,
                class_bigrams=counts,
            )
    return model


def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with a ``row`` id, token ``codes`` and the ``rare`` (non-lexicon) words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, COUNT_BATCH_BYTES):
            words = split_words(batch["text"])
            n_rows = len(batch)
            ranks = pc.index_in(words.distinct, lexicon.words).fill_null(-1).to_numpy()
            codes = np.where(
                ranks < 0, -lexicon.units_of(words.distinct), ranks
            ).astype("<i4")
            codes = codes[words.codes]
            offsets = lengths_to_offsets(np.bincount(words.owners, minlength=n_rows))
            is_rare = codes < 0
            rare_words = words.distinct.take(words.codes[is_rare])
            columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            columns["codes"] = _pack_as_binary(codes, offsets)
            columns["rare"] = build_list_array(
                rare_words, np.bincount(words.owners[is_rare], minlength=n_rows)
            )
            yield pa.record_batch(columns)

    other_fields = [f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes]
    encoded = texts.mapInArrow(
        encode, ", ".join([*other_fields, "codes binary", "rare array<string>"])
    )
    return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))


def _pack_as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets as binary, the cheapest type for Spark to transfer."""
    return strings_from_buffers(values.view(np.uint8), values.itemsize * offsets).cast(
        pa.binary()
    )


def _join_rare_words(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a ``joined`` column with the position, class and count of each in-vocabulary rare word."""
    if vocabulary.isEmpty():
        empty_array = F.array().cast(
            "array<struct<place: int, class: long, count: long>>"
        )
        return encoded.withColumn("joined", empty_array)
    rare_words = encoded.select("row", F.posexplode("rare").alias("place", "word"))
    matched = lookup_join(
        rare_words, vocabulary, ["word"], ["row"], "inner"
    ).repartition("row")
    match_list = F.collect_list(F.struct("place", "class", "count")).alias("joined")
    return encoded.join(
        materialize(matched.groupBy("row").agg(match_list)), "row", "left"
    )


def _build_lexicon(vocabulary: DataFrame, settings: ClassModelSettings) -> Lexicon:
    top_words = _collect_lexicon_rows(vocabulary, settings)
    if not len(top_words):
        top_words = pa.table({"word": [END_TOKEN], "count": [0]})
    return Lexicon(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy(), settings
    )


def _collect_lexicon_rows(
    vocabulary: DataFrame, settings: ClassModelSettings
) -> pa.Table:
    words = vocabulary.filter(F.octet_length("word") <= MAX_LEXICON_WORD_BYTES)
    is_end = F.col("word") == END_TOKEN
    size, min_count = _find_lexicon_cutoff(words.filter(~is_end), settings)
    top_words = words.filter(is_end | (F.col("count") >= min_count))
    return top_words.orderBy(~is_end, F.desc("count"), "word").limit(1 + size).toArrow()


def _find_lexicon_cutoff(
    words: DataFrame, settings: ClassModelSettings
) -> tuple[int, int]:
    """Return the lexicon size and minimum word count, computed from a histogram of the counts.

    A plain top-k would send k words from every partition to a single task. Words with the same count
    are included or excluded together, unless some are needed to reach ``single_words``.
    """
    max_size = max(settings.carried_words, settings.single_words)
    histogram = words.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(max_size).toArrow()
    if not len(histogram):
        return 0, 0
    cumulative = histogram["words"].to_numpy().cumsum()
    size = min(
        max(cumulative[cumulative <= max_size].max(initial=0), settings.single_words),
        cumulative[-1],
    )
    return int(size), histogram["count"][np.searchsorted(cumulative, size)].as_py()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, COUNT_BATCH_BYTES):
        words = split_words(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        yield pa.record_batch({"word": words.distinct, "count": counts}).filter(
            counts > 0
        )
        yield pa.record_batch(
            {"word": pa.array([END_TOKEN], words.distinct.type), "count": [len(batch)]}
        )


def _count_bigrams(
    carried_units: np.ndarray, units: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, COUNT_BATCH_BYTES, "codes"):
        tokens = _Tokens.of(batch)
        stream = tokens.stream(tokens.translated(carried_units, np.arange(units)))
        pairs, counts = np.unique(stream[:-1] << 32 | stream[1:], return_counts=True)
        left = (pairs >> 32).astype(np.int32)
        right = pairs.astype(np.int32)
        yield pa.record_batch({"left": left, "right": right, "count": counts})


def _count_class_bigrams(
    classifier: _Classifier, shape: tuple[int, int], rows: pa.RecordBatch
) -> np.ndarray:
    counts = np.zeros(shape, np.int64)
    for _, tokens, classes in classifier.classify([rows]):
        stream = tokens.stream(classes)
        counts.flat += np.bincount(
            stream[:-1] * shape[1] + stream[1:], minlength=counts.size
        )
    return counts


def _count_class_contexts(
    classifier: _Classifier, lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count, per batch, how often each bucketed word occurs next to each class."""
    n_classes = lexicon.settings.classes + 1
    lexicon_size = len(lexicon.words)
    for batch, tokens, classes in classifier.classify(batches):
        rare_words = batch["rare"].flatten().dictionary_encode()
        word_ids = tokens.codes.astype(np.int64)
        word_ids[word_ids < 0] = lexicon_size + rare_words.indices.to_numpy()
        is_bucketed = word_ids > min(lexicon.settings.single_words, lexicon_size - 1)
        pos, word_ids, classes = (
            tokens.places()[is_bucketed],
            tokens.stream(word_ids),
            tokens.stream(classes),
        )
        contexts = [
            np.where(word_ids[i] == word_ids[pos], n_classes, classes[i])
            for i in (pos - 1, pos + 1)
        ]
        entries = np.sort(
            np.tile(word_ids[pos], 2) << 32 | encode_context_cells(*contexts, n_classes)
        )

        class_by_word = np.zeros(lexicon_size + len(rare_words.dictionary), np.int64)
        class_by_word[word_ids] = classes
        starts = np.flatnonzero(run_start_mask(entries >> 32))
        unique_ids = entries[starts] >> 32
        offsets = np.append(starts, len(entries))
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([lexicon.words, rare_words.dictionary]).take(
                    unique_ids
                ),
                "class": class_by_word[unique_ids],
                "cells": _pack_as_binary(entries.astype(CELL_DTYPE), offsets),
            }
        )


def _sum_scores(
    classifier: _Classifier,
    carried_counts: np.ndarray,
    steps: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    log_counts = np.log10(carried_counts + 1)
    for batch, tokens, classes in classifier.classify(batches):
        stream = tokens.stream(classes)
        in_lexicon = tokens.codes > 0
        n_tokens = np.bincount(tokens.owners, minlength=len(batch)) + 1
        class_scores = np.add.reduceat(
            steps[stream[:-1], stream[1:]], n_tokens.cumsum() - n_tokens
        )
        doc_indices = np.append(
            tokens.owners[in_lexicon], pc.list_parent_indices(batch["joined"])
        )
        joined_counts = batch["joined"].flatten().field("count").to_numpy()
        token_log_counts = np.append(
            log_counts[tokens.codes[in_lexicon]], np.log10(joined_counts + 1)
        )
        count_scores = (
            np.bincount(doc_indices, token_log_counts, len(batch))
            + log_counts[BOUNDARY_CLASS]
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ROW_KEY},
                "n_tokens": n_tokens,
                # The end token counts as known unless the training set was empty.
                "n_known": np.bincount(doc_indices, minlength=len(batch))
                + (carried_counts[BOUNDARY_CLASS] > 0),
                "by_count": count_scores,
                "score": count_scores + class_scores,
            }
        )
