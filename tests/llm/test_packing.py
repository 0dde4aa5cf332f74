"""Test token IDs against the tokenizer, splits against brute force, and the packing round trip."""

from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadgauge.llm.packing import (
    PackingSettings,
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from roadgauge.llm.tokens import WordEncoder, read_tokenizer
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003a1.'é😀<",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder(read_tokenizer())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    actual = [
        ids[start:stop].tolist()
        for _, ids, offsets in encoder.encode(pa.array(texts))
        for start, stop in pairwise(offsets)
    ]
    assert actual == [encode_text(tokenizer, text) for text in texts]


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_splits_minimize_cost(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(splits: list[int]) -> float:
        if max(np.diff(splits)) > 8:
            return np.inf
        return sum(8 - np.diff(splits)) + sum(
            penalties[positions.index(split)] for split in splits
        )

    candidates = [
        subset
        for size in range(len(steps))
        for subset in combinations(positions[1:-1], size)
    ]
    splits = find_optimal_splits(positions, penalties, 8)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in candidates
    )


def test_sequences_contain_every_token_once_in_order(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 7 * n, "cc") for n in range(1, 60)),
        "no stop " * 9000,
    ]
    packing_settings = PackingSettings(sequence_tokens=256, documents_per_block=16)
    packed = pack_documents(
        with_conflicting_columns(documents(spark, texts), "start"), packing_settings
    )
    chunks = packed.orderBy("sequence_id", "offset").collect()
    expected = [[*encode_text(tokenizer, text), 0] for text in texts]
    assert sum((unpack_token_ids(chunk.token_ids) for chunk in chunks), []) == sum(
        expected, []
    )

    sequences = defaultdict(list)
    for chunk in chunks:
        ids = expected[chunk.doc_id]
        assert (
            unpack_token_ids(chunk.token_ids)
            == ids[chunk.start : chunk.start + chunk.length]
        )
        assert (chunk.doc_tokens, chunk.offset) == (
            len(ids),
            len(sequences[chunk.sequence_id]),
        )
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.token_ids)
    assert max(map(len, sequences.values())) <= 256
    assert len({seq_id >> 32 for seq_id in sequences}) > 1

    padded = {
        row[0]: unpack_token_ids(row[-1])
        for row in build_padded_sequences(packed, packing_settings).collect()
    }
    assert padded == {
        seq_id: ids + [0] * (256 - len(ids)) for seq_id, ids in sequences.items()
    }
    repartitioned = pack_documents(
        documents(spark, texts).repartition(7), packing_settings
    )
    assert repartitioned.orderBy("sequence_id", "offset").collect() == chunks


def test_splits_at_sentence_boundaries_with_little_padding(spark, tokenizer):
    docs = documents(spark, [generate_prose(n, 900) for n in range(40)])
    chunks = pack_documents(docs, PackingSettings(long_sentence=1024)).collect()
    non_final_chunks = [
        chunk for chunk in chunks if chunk.start + chunk.length < chunk.doc_tokens
    ]
    assert {
        tokenizer.decode(unpack_token_ids(chunk.token_ids))[-1]
        for chunk in non_final_chunks
    } <= {".", "\n"}
    capacity = 1024 * len({chunk.sequence_id for chunk in chunks})
    assert non_final_chunks and sum(chunk.length for chunk in chunks) > 0.96 * capacity


def test_packs_null_ids_and_duplicate_rows(spark):
    docs = documents(spark, ["a", "a", "b c", None], [5, 5, None, None])
    chunks = pack_documents(docs).orderBy("sequence_id", "offset").collect()
    assert [(row.doc_id, row.length) for row in chunks] == [
        (None, 1),
        (None, 3),
        (5, 2),
        (5, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []
