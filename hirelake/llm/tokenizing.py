"""Tokenize documents with byte-level BPE and split them into pieces that fit a sequence."""

import os
import zlib
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hirelake.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    map_texts,
    owners,
    concat_ranges,
    release_memory,
)
from hirelake.llm.corpus import doc_id_as_long, sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 600_000
MAX_CACHE_BYTES = 16 << 20
WORDS_PER_CALL = 2_000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_into_pieces(
    documents: DataFrame,
    capacity: int,
    eos_id: int,
    tokenizer_file: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize (doc_id, text) rows and return (doc_id, piece, start, length, ids_crc32) per piece.

    Each document's token ids are followed by ``eos_id``. Null text is treated as empty, and special
    token strings are encoded as ordinary text. Only documents longer than ``capacity`` are split,
    with the remainder in the first piece. ``with_ids`` adds the ``ids`` column. The tokenizer file,
    by default the one in ``$TOKENIZER_DIR``, is read on the driver and broadcast to the executors.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = path.read_text(encoding="utf-8")
    _load_tokenizer(definition)
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        release_memory()
        ids, offsets = _get_encoder(broadcast_definition.value).encode(batch["text"])
        ids, doc_lengths = (
            np.insert(ids, offsets[1:], eos_id).astype("<u4"),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = owners(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        piece_offsets = lengths_to_offsets(end - start)
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids_crc32": [zlib.crc32(ids[lo:hi]) for lo, hi in pairwise(piece_offsets)],
        }
        return (
            columns | {"ids": to_list_array(ids.astype(np.int32), piece_offsets)}
            if with_ids
            else columns
        )

    schema = f"{PIECE_SCHEMA}, ids array<int>" if with_ids else PIECE_SCHEMA
    return map_texts(
        documents.select(doc_id_as_long(), sanitize_text()),
        tokenize_batch,
        schema,
        SLICE_BYTES,
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if not is_supported or tokenizer.normalizer is not None:
        raise ValueError(
            "need a byte-level tokenizer without a normalizer or a prefix space"
        )
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingWordEncoder:
    """Encoder that returns the same ids as the tokenizer but calls it only for uncached words.

    A byte-level tokenizer never merges across word boundaries, so a text's ids are its words' ids
    concatenated. Caching the most frequent words is several times faster than encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = _load_tokenizer(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of non-null texts and the per-text offsets."""
        content = from_binary_array(texts.cast(pa.binary()), np.uint8)
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        word_offsets = _find_word_boundaries(content, text_offsets)

        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(content, word_offsets)]
        ).dictionary_encode()
        # The hash table of all words was the largest allocation, and later steps cannot reuse it.
        release_memory()
        self._ids = pa.concat_arrays(
            [self._ids, self._ask(dict_array.dictionary[num_cached:])]
        )
        self._words, word_indices = (
            dict_array.dictionary,
            dict_array.indices[num_cached:],
        )
        encoded = self._ids.take(word_indices)
        self._count_and_forget(word_indices.to_numpy())
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), offsets.astype(np.int64)

    def _ask(self, words: pa.Array) -> pa.Array:
        ids = [np.zeros(0, np.int32)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].cast(pa.string())
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch.to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(ids)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )

    def _count_and_forget(self, word_indices: np.ndarray) -> None:
        use_counts = np.bincount(word_indices, minlength=len(self._words))
        use_counts[: len(self._uses)] += self._uses
        self._uses = use_counts
        while (
            len(self._words) > REMEMBERED_WORDS or self._words.nbytes > MAX_CACHE_BYTES
        ):
            most_used = np.argsort(-self._uses, kind="stable")[
                : len(self._words) * 2 // 3
            ]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split before a space and around a newline, if visible text follows."""
    is_visible = np.arange(256) > ord(" ")
    is_visible[list(UNICODE_SPACE_LEAD_BYTES)] = False
    next_is_visible = is_visible[content[1:]]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_offsets] = True
    next_is_visible &= ~is_boundary[1:-1]
    line_breaks = (content[:-1] == ord("\n")) & next_is_visible
    is_boundary[:-2] |= line_breaks | (content[:-1] == ord(" ")) & next_is_visible
    is_boundary[1:-1] |= line_breaks
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingWordEncoder:
    """Return this Python worker's encoder, single-threaded by default as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingWordEncoder(definition)
