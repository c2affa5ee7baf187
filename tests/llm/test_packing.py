"""Tests that token IDs match the reference tokenizer and that packed sequences round-trip."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm import queries, tokenizing
from hirelake.llm.packing import (
    PackingConfig,
    pack_best_fit,
    pack_documents,
    pack_pieces,
    build_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_corpus,
    prose,
)
from tests.support import make_df

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0  　", *"aZ9.é漢😀§—", "'s", "'", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], tokenizing.DEFAULT_TOKENIZER).read_text(
        "utf-8"
    )


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_caching_encoder_matches_reference_tokenizer(definition, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    encoder = tokenizing.CachingWordEncoder(definition)
    text_strategy = (
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_token_ids_match(batch):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(encode, batch)
        )

    assert_token_ids_match()


def test_best_fit_selects_fullest_bin_that_fits():
    lengths, bin_loads = random.Random(0).choices(range(1, 51), k=500), []
    for length, bin_index, offset in zip(lengths, *pack_best_fit(lengths, 50)):
        assert offset == max(
            (load for load in bin_loads if load + length <= 50), default=0
        )
        bin_loads += [0] * int(offset == 0)
        assert bin_loads[bin_index] == offset
        bin_loads[bin_index] += length


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(prose(n, n) for n in range(60)),
    ]
    config = PackingConfig(capacity=64, group_items=20, fan_in=3)
    packed_df = pack_documents(make_corpus(spark, texts), 2, config, with_ids=True)
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    pieces = packed_df.orderBy("piece").collect()
    reconstructed = defaultdict(list)
    for piece in pieces:
        ids = sequences[piece.sequence_id][piece.offset :][: piece.length]
        assert piece.start == len(reconstructed[piece.doc_id]) and (
            not piece.piece or len(ids) == 64
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        reconstructed[piece.doc_id] += ids
    assert reconstructed == {
        doc_id: encode(text) + [2] for doc_id, text in enumerate(texts)
    }
    assert validate_and_count_sequences(pieces, 64) == len(sequences)


def test_merges_underfilled_bins_hierarchically(spark):
    pieces_df = make_df(
        spark, tokenizing.PIECE_SCHEMA, [(i, 0, 0, 5, i) for i in range(200)]
    )
    packed = pack_pieces(
        pieces_df, PackingConfig(capacity=1_000, group_items=10, fan_in=4)
    ).collect()
    assert len(packed) == 200 and validate_and_count_sequences(packed, 1_000) == 1


def test_sample_sequence_count_is_within_one_percent_of_lower_bound(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert (
        validate_and_count_sequences(pieces, 1_024)
        <= 1.01 * sum(piece.length for piece in pieces) / 1_024
    )


def test_packs_all_edge_case_rows(spark, encode):
    docs_df = make_edge_case_documents(spark)
    pieces = pack_documents(docs_df, 2).collect()
    assert sum(p.length for p in pieces) == sum(
        len(encode(row.text)) + 1 for row in docs_df.collect()
    )
    assert validate_and_count_sequences(pieces, 1_024)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_corpus(spark, []), 2).collect() == []


def test_rejects_tokenizer_that_merges_across_words(spark):
    unsupported_path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(make_corpus(spark, []), 2, tokenizer_file=unsupported_path)
