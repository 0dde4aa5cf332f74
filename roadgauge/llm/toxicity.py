"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

Every word in the examples is a term, with its document frequency taken from the whole corpus. A few
words make a text toxic, and among hundreds of others they would barely affect cosine similarity.
Term weights are therefore supervised: a word is boosted the more reliably it indicates toxic
examples, and its base weight decays, though never to zero, as more examples contain it. Word stems
are also terms, but get only the boost.

The nearest examples are retrieved from a block-max index and vote by inverse distance. A logistic
curve, fitted to the examples' leave-one-out votes, maps a vote to a probability (Platt, 1999).
Executors build the index block by block and share it as files (see ``shared_files``).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgauge.llm import block_max
from roadgauge.llm.arrays import (
    build_list_array,
    normalize_texts,
    split_batches,
    split_words,
    iter_text_slices,
)
from roadgauge.llm.block_max import PostingsBlock, BlockMaxIndex, Vectors
from roadgauge.llm.frames import sanitized_text, with_struct_fields, workspace
from roadgauge.llm.shared_files import (
    PACKED_SCHEMA,
    CompressedObject,
    SharedObjects,
    pack,
    share,
)
from roadgauge.operators.joins import lookup_join
from roadgauge.operators.ordering import add_row_numbers
from roadgauge.sources.scratch import materialize

STEM_LENGTH = 5
# With the many terms in a sample, some reach this G statistic by chance alone.
SIGNIFICANCE_THRESHOLD = 10.0
# A word's base weight is halved once it appears in this many examples.
SHRINKAGE_EXAMPLES = 10
# The boost scales with this power of the toxic fraction among the examples containing a term.
PURITY_EXPONENT = 6
# Terms with at least this ``emphasis`` are reported as evidence.
MIN_INDICATIVE_BOOST = 2.0
# Keeps both the weight of a zero-distance neighbour and the logit of a unanimous vote finite.
LOGIT_SMOOTHING = 0.01
SEARCH_BATCH_TEXTS = 512
SEARCH_BATCH_BYTES = 1 << 20

_PREDICTION_SCHEMA = (
    "score double, terms array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, toxic: long>>"
)


@dataclass(frozen=True)
class NeighbourSettings:
    """The maximum size of the labelled sample and the number of neighbours that vote."""

    max_examples: int = 20_000
    neighbours: int = 10
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """The example index, its total (``examples``) and ``toxic`` counts, and the calibration."""

    index: SharedObjects
    examples: int
    toxic: int
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def votes(self, similarities: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each row's inverse-distance-weighted vote, or the prior if it has no neighbour."""
        weights = (similarities > 0) / (1 + LOGIT_SMOOTHING - similarities)
        prior = self.toxic / max(self.examples, 1)
        totals = weights.sum(axis=1)
        votes = np.full(len(similarities), prior)
        return np.divide(
            (weights * labels).sum(axis=1), totals, out=votes, where=totals > 0
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> ToxicityModel:
    """Fit on up to ``max_examples`` documents that appear in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored. Identical texts are deduplicated into one example, which is
    toxic if at least half of its labels are. With no examples, every text scores near zero.
    """
    with workspace(docs.sparkSession):
        sample_df = _sample_labelled_examples(docs, labels, settings)
        num_examples, num_toxic = sample_df.agg(
            F.count("*"), F.zeroifnull(F.sum("toxic"))
        ).first()
        index = _build_index(docs, sample_df, num_examples, num_toxic)
        model = ToxicityModel(index, num_examples, num_toxic, settings.neighbours)
        votes = sample_df.mapInArrow(
            partial(_leave_one_out_votes, model), "vote double, toxic long"
        )
        votes = votes.toArrow().sort_by([("vote", "ascending"), ("toxic", "ascending")])
    slope, intercept = _calibrate(*(column.to_numpy() for column in votes.columns))
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, with the indicative ``terms`` and ``neighbours`` as evidence.

    Similarity ties are broken by lowest id. Each text is scored as a whole, and a task needs about
    thirty times its size in memory. A text that is null, has no words or shares no term with any
    example has no neighbours, and is scored from the overall fraction of toxic examples.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searcher = _NeighbourSearcher(model.index.open())
        for texts in batches:
            for rows in iter_text_slices(texts, SEARCH_BATCH_BYTES, SEARCH_BATCH_TEXTS):
                terms, *neighbours = searcher.nearest(texts[rows], model.neighbours)
                _, similarities, labels = neighbours
                logits = (
                    model.slope * _logit(model.votes(similarities, labels))
                    + model.intercept
                )
                fields = [column[similarities > 0] for column in neighbours]
                neighbour_structs = pa.StructArray.from_arrays(
                    fields, ["doc_id", "similarity", "toxic"]
                )
                predictions = [
                    _sigmoid(logits),
                    terms,
                    build_list_array(neighbour_structs, (similarities > 0).sum(axis=1)),
                ]
                yield pa.StructArray.from_arrays(
                    predictions, ["score", "terms", "neighbours"]
                )

    return with_struct_fields(docs, predict_udf(sanitized_text()))


class _ExampleBlock(NamedTuple):
    """A block of indexed examples. ``telling`` flags the term rows that indicate toxicity."""

    block: PostingsBlock
    doc_ids: np.ndarray
    toxic: np.ndarray
    telling: np.ndarray


class _NeighbourSearcher:
    """Per-task search over all blocks. Examples are numbered from 1 by id; 0 means no match."""

    def __init__(self, parts: Sequence[_ExampleBlock]) -> None:
        doc_ids = np.concatenate([[0], *(part.doc_ids for part in parts)])
        labels = np.concatenate([[0], *(part.toxic for part in parts)])
        order = np.append(0, 1 + np.lexsort((labels[1:], doc_ids[1:])))
        block_ends = np.cumsum([1, *(part.block.size for part in parts)])
        example_numbers = np.split(np.argsort(order), block_ends)[1:-1]
        self.parts = parts
        self.doc_ids = doc_ids[order]
        self.toxic = labels[order]
        self.index = BlockMaxIndex([part.block for part in parts], example_numbers)

    def nearest(
        self, texts: pa.Array, k: int
    ) -> tuple[pa.Array, *tuple[np.ndarray, ...]]:
        """Return each text's indicative terms and its top-k ids, similarities and labels."""
        tf_vectors, term_names = _term_frequencies(texts)
        term_rows = self.index.rows_of(tf_vectors.terms)
        term_weights = np.zeros(len(term_names))
        is_indicative = np.zeros(len(term_names), bool)
        for part, block_rows in zip(self.parts, term_rows, strict=True):
            np.maximum(term_weights, part.block.factors[block_rows], out=term_weights)
            is_indicative |= part.telling[block_rows]
        neighbours, similarities = self.index.nearest(
            tf_vectors.scaled(term_weights), term_rows, k
        )
        evidence_mask = is_indicative[tf_vectors.codes]
        term_counts = np.bincount(
            tf_vectors.owners[evidence_mask], minlength=len(texts)
        )
        terms = build_list_array(
            term_names.take(tf_vectors.codes[evidence_mask]).cast(pa.string()),
            term_counts,
        )
        return terms, self.doc_ids[neighbours], similarities, self.toxic[neighbours]


def _term_frequencies(texts: pa.Array) -> tuple[Vectors, pa.Array]:
    """Return sublinear term frequency vectors, 1 + ln(count), and the term names.

    A term is a 64-bit hash whose lowest bit is 1 for a word and 0 for a stem.
    """
    words = split_words(normalize_texts(texts))
    stems = pc.utf8_replace_slice(
        words.distinct, STEM_LENGTH, 1 << 31, "*"
    ).dictionary_encode()
    term_names = pa.concat_arrays([words.distinct, stems.dictionary])
    term_bytes = term_names.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64).view(
        np.int64
    )
    hashes = hashes << 1 | (np.arange(len(term_names)) < len(words.distinct))
    order = np.argsort(hashes)
    codes = np.zeros(len(term_names), np.int64)
    codes[order] = np.arange(len(term_names))

    has_stem = (pc.utf8_length(words.distinct).to_numpy() > STEM_LENGTH)[words.codes]
    stem_codes = codes[len(words.distinct) :][stems.indices.to_numpy()]
    row_bits = words.owners << 32
    packed_keys = (
        row_bits | codes[words.codes],
        row_bits[has_stem] | stem_codes[words.codes[has_stem]],
    )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    coordinates = packed_keys >> 32, packed_keys & 0xFFFFFFFF
    return Vectors(
        len(texts), *coordinates, hashes[order], 1 + np.log(counts)
    ), term_names.take(order)


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, settings: NeighbourSettings
) -> DataFrame:
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    sampled_labels_df = (
        labels.dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"))
        .limit(settings.max_examples)
    )
    examples_df = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    majority_label = (F.avg("toxic") >= 0.5).cast("long").alias("toxic")
    min_doc_id = F.min("doc_id").cast("long").alias("doc_id")
    return materialize(examples_df.groupBy("text").agg(min_doc_id, majority_label))


def _build_index(
    docs: DataFrame, sample_df: DataFrame, num_examples: int, num_toxic: int
) -> SharedObjects:
    with workspace(docs.sparkSession):
        vectors_df = _build_blocked_term_vectors(sample_df)
        weights_df = _compute_term_weights(docs, vectors_df, num_examples, num_toxic)
        cogrouped = vectors_df.groupBy("block").cogroup(weights_df.groupBy("block"))
        return share(
            cogrouped.applyInArrow(
                lambda vectors, weights: pack(
                    CompressedObject(_index_block(vectors, weights))
                ),
                PACKED_SCHEMA,
            )
        )


def _build_blocked_term_vectors(sample_df: DataFrame) -> DataFrame:
    """Return each example's ``terms``, ``frequencies`` and assigned ``block`` number.

    Examples are clustered into blocks by label and most frequent term, a proxy for language. This
    keeps a block's maximum scores low for most unrelated texts.
    """

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tf_vectors, _ = _term_frequencies(batch["text"])
            term_counts = np.bincount(tf_vectors.owners, minlength=len(batch))
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "toxic")},
                    "terms": build_list_array(
                        tf_vectors.terms[tf_vectors.codes], term_counts
                    ),
                    "frequencies": build_list_array(tf_vectors.weights, term_counts),
                }
            )

    schema = "doc_id long, toxic long, terms array<long>, frequencies array<double>"
    top_term = F.expr(
        "get(terms, int(array_position(frequencies, array_max(frequencies))) - 1)"
    )
    terms_df = sample_df.mapInArrow(extract_terms, schema).withColumn(
        "commonest", top_term
    )
    vectors_df = materialize(
        terms_df.withColumn("example", F.monotonically_increasing_id())
    )
    sort_keys = ["toxic", "commonest", "doc_id", "example"]
    numbered_df = add_row_numbers(vectors_df.select(sort_keys), sort_keys, "place")
    blocks_df = numbered_df.selectExpr(
        "example", f"place div {block_max.BLOCK_VECTORS} as block"
    )
    return lookup_join(vectors_df, blocks_df, ["example"], ["example"], "inner")


def _compute_term_weights(
    docs: DataFrame, vectors_df: DataFrame, num_examples: int, num_toxic: int
) -> DataFrame:
    """Return each block's terms with their corpus ``idf`` and supervised weight (``emphasis``)."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tf_vectors, _ = _term_frequencies(batch["text"])
            doc_freqs = np.bincount(tf_vectors.codes, minlength=len(tf_vectors.terms))
            yield pa.record_batch(
                {"term": tf_vectors.terms, "holders": doc_freqs}
            ).filter(doc_freqs > 0)

    doc_freqs_df = docs.select(sanitized_text()).mapInArrow(
        count_doc_frequencies, "term long, holders long"
    )
    idf = 1 + F.ln((1 + docs.count()) / (1 + F.sum("holders")))
    block_terms = vectors_df.select(
        "block", "toxic", F.explode("terms").alias("term")
    ).groupBy("term", "block")
    block_terms = block_terms.agg(
        F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses")
    )
    toxic_freq, clean_freq = (
        F.sum(name).over(Window.partitionBy("term")) for name in ("hits", "misses")
    )
    is_word = F.col("term").bitwiseAND(1)
    base_weight = 1 / (1 + (toxic_freq + clean_freq) / SHRINKAGE_EXAMPLES)
    supervised_weight = is_word * base_weight + _toxic_term_gain(
        toxic_freq, clean_freq, num_toxic, num_examples - num_toxic
    )
    weights_df = block_terms.select(
        "term", "block", supervised_weight.alias("emphasis")
    ).filter("emphasis > 0")
    return materialize(
        weights_df.join(doc_freqs_df.groupBy("term").agg(idf.alias("idf")), "term")
    )


def _toxic_term_gain(
    toxic_freq: Column, clean_freq: Column, num_toxic: int, num_clean: int
) -> Column:
    """Return a boost for terms significantly associated with toxic examples (G-test), else 0."""
    if not (num_toxic and num_clean):
        return F.lit(0.0)

    def g_statistic(toxic_count: Column, clean_count: Column) -> Column:
        def cell_contribution(observed: Column, class_size: int) -> Column:
            expected = (
                (toxic_count + clean_count) * class_size / (num_toxic + num_clean)
            )
            return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(
                0
            )

        return 2 * (
            cell_contribution(toxic_count, num_toxic)
            + cell_contribution(clean_count, num_clean)
        )

    excess = (
        g_statistic(toxic_freq, clean_freq)
        + g_statistic(num_toxic - toxic_freq, num_clean - clean_freq)
        - SIGNIFICANCE_THRESHOLD
    )
    purity = (toxic_freq / (toxic_freq + clean_freq + 1)) ** PURITY_EXPONENT
    return F.when(
        (toxic_freq * num_clean > clean_freq * num_toxic) & (excess > 0),
        excess * purity,
    ).otherwise(0)


def _index_block(vectors: pa.Table, weights: pa.Table) -> _ExampleBlock:
    weights = weights.sort_by("term")
    terms, idf, supervised_weights = (
        weights[name].to_numpy() for name in ("term", "idf", "emphasis")
    )
    row_indices = pc.list_parent_indices(vectors["terms"].combine_chunks()).to_numpy()
    flat_terms, frequencies = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "frequencies")
    )
    has_weight = np.isin(flat_terms, terms)
    codes = np.searchsorted(terms, flat_terms[has_weight])
    tf_vectors = Vectors(
        len(vectors), row_indices[has_weight], codes, terms, frequencies[has_weight]
    )
    return _ExampleBlock(
        PostingsBlock(
            tf_vectors,
            idf * supervised_weights,
            tf_vectors.lengths(idf * supervised_weights),
        ),
        vectors["doc_id"].to_numpy(),
        vectors["toxic"].to_numpy(),
        np.append(supervised_weights >= MIN_INDICATIVE_BOOST, False),
    )


def _leave_one_out_votes(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each example's neighbour vote, excluding the example itself."""
    searcher = _NeighbourSearcher(model.index.open())
    for batch in batches:
        for rows in iter_text_slices(
            batch["text"], SEARCH_BATCH_BYTES, SEARCH_BATCH_TEXTS
        ):
            queries = batch[rows]
            _, doc_ids, similarities, labels = searcher.nearest(
                queries["text"], model.neighbours + 1
            )
            is_other = doc_ids != queries["doc_id"].to_numpy()[:, None]
            in_top_k = is_other & (is_other.cumsum(axis=1) <= model.neighbours)
            votes = model.votes(similarities * in_top_k, labels)
            yield pa.record_batch({"vote": votes, "toxic": queries["toxic"]})


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept on the vote logits, lightly regularised towards the identity."""
    features = np.column_stack([_logit(votes), np.ones(len(votes))])
    identity_coefs = np.array([1.0, 0.0])
    # The logistic loss has curvature at most 1/4, so these steps never overshoot.
    hessian_bound = features.T @ features / 4 + np.eye(2)
    coefs = identity_coefs
    for _ in range(500):
        residuals = labels - _sigmoid(features @ coefs)
        coefs = coefs + np.linalg.solve(
            hessian_bound, features.T @ residuals + identity_coefs - coefs
        )
    return float(coefs[0]), float(coefs[1])


def _logit(votes: np.ndarray) -> np.ndarray:
    return np.log((votes + LOGIT_SMOOTHING) / (1 - votes + LOGIT_SMOOTHING))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
