"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007) of n-gram counts.

Each count is quantised to a level on a logarithmic scale, and the pairs (key, 1) to (key, level)
are inserted. A lookup probes successive levels until one misses, so a level can be overestimated
but never underestimated. The n-grams themselves are not stored, and a rare one costs 1.5 bytes.

The upper 32 bits of a key select the shard. Within a shard, an n-gram is identified by the lower 32
bits alone, so only four bytes are shuffled. With a million n-grams per shard, about 1 in 4,000
collides, far below the filter's own false positive rate. Unigrams keep their full key so that their
counts are exact.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Row

from hirelake.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    mix_hash,
    find_run_offsets,
    hash_to_range,
)

LEVEL_RATIO = 1.5
BITS_PER_ENTRY = 12
# All bits of an entry are in one 64-bit cell, so a probe costs one memory access.
NUM_HASH_BITS = 5
SHARD_SCHEMA = "shard long, cells binary, words binary, counts binary, tokens long"
KEY_BATCH_SCHEMA = "shard long, lower binary, upper binary"
HALF_KEY_BITS = np.uint64(32)

# The minimum count per level (from level 1) and the representative count per level (from level 0).
LEVEL_LOWER_BOUNDS = np.unique(np.ceil(LEVEL_RATIO ** np.arange(100)))
LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(LEVEL_LOWER_BOUNDS[:-1] * (LEVEL_LOWER_BOUNDS[1:] - 1))]
)


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unigram keys. Unigram keys are even and longer n-gram keys are odd."""
    return keys & np.uint64(1) == 0


def pack_key_batches(keys: np.ndarray, width: int) -> tuple[dict, np.ndarray]:
    """Pack sorted keys into one row per shard. Return the columns and the offsets into ``keys``."""
    shard_ids = hash_to_range(keys, width)
    unigram_mask = is_unigram(keys)
    offsets = find_run_offsets(shard_ids)
    lower = to_binary_array(keys.astype(np.uint32), offsets)
    upper = to_binary_array(
        (keys[unigram_mask] >> HALF_KEY_BITS).astype(np.uint32),
        lengths_to_offsets(unigram_mask)[offsets],
    )
    return {"shard": shard_ids[offsets[:-1]], "lower": lower, "upper": upper}, offsets


def unpack_key_batches(
    key_batches: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack one shard's key batches into shard-local keys and per-batch offsets."""
    keys = from_binary_array(key_batches["lower"], np.uint32).astype(np.uint64)
    keys[is_unigram(keys)] |= (
        from_binary_array(key_batches["upper"], np.uint32).astype(np.uint64)
        << HALF_KEY_BITS
    )
    return (
        keys,
        lengths_to_offsets(pc.binary_length(key_batches["lower"]).to_numpy()) // 4,
    )


def _to_shard_local_keys(keys: np.ndarray) -> np.ndarray:
    return np.where(is_unigram(keys), keys, keys.astype(np.uint32))


def build_shard(keys: np.ndarray, counts: np.ndarray) -> dict:
    """Build a shard's Bloom filter and exact unigram counts from sorted, distinct keys."""
    levels = np.searchsorted(LEVEL_LOWER_BOUNDS, counts, side="right")
    unigram_mask = is_unigram(keys)
    cells = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max() + 1):
        hashes = mix_hash(_to_shard_local_keys(keys[levels >= level]), level)
        np.bitwise_or.at(
            cells, hash_to_range(hashes, len(cells)), _compute_bloom_masks(hashes)
        )
    return {
        "cells": cells.tobytes(),
        "words": keys[unigram_mask].tobytes(),
        "counts": counts[unigram_mask].tobytes(),
        "tokens": int(counts[unigram_mask].sum()),
    }


def _compute_bloom_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * NUM_HASH_BITS, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return masks


class CountFilter(NamedTuple):
    """Concatenated shards: ``cells`` with offsets ``bounds``, and sorted ``words`` with ``counts``."""

    cells: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def join(cls, rows: Iterable[Row], shard_sizes: np.ndarray) -> "CountFilter":
        """Assemble a filter from shard rows, given the number of cells and words in each shard."""
        cell_offsets = lengths_to_offsets(np.maximum(shard_sizes[:, 0], 1))
        word_offsets = lengths_to_offsets(shard_sizes[:, 1])
        cells = np.zeros(cell_offsets[-1], np.uint64)
        words = np.zeros(word_offsets[-1], np.uint64)
        counts = np.zeros(len(words), np.int64)
        for row in rows:
            for target, shard_bytes, offsets in (
                (cells, row.cells, cell_offsets),
                (words, row.words, word_offsets),
                (counts, row.counts, word_offsets),
            ):
                values = np.frombuffer(shard_bytes, target.dtype)
                target[offsets[row.shard] :][: len(values)] = values
        return cls(cells, cell_offsets, words, counts)

    @classmethod
    def of_shard(cls, cells: bytes = bytes(8), words: bytes = b"", counts: bytes = b""):
        """Create a single-shard filter, valid only for that shard's keys. Empty by default."""
        return cls(
            np.frombuffer(cells, np.uint64),
            lengths_to_offsets([len(cells) // 8]),
            np.frombuffer(words, np.uint64),
            np.frombuffer(counts, np.int64),
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's quantised count level: the number of consecutive probes that hit."""
        shard_ids = hash_to_range(keys, len(self.bounds) - 1)
        keys = _to_shard_local_keys(keys)
        starts = self.bounds[shard_ids]
        sizes = np.diff(self.bounds)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, len(LEVEL_COUNTS)):
            hashes = mix_hash(keys[active_indices], level)
            cells = self.cells[
                starts[active_indices] + hash_to_range(hashes, sizes[active_indices])
            ]
            active_indices = active_indices[_compute_bloom_masks(hashes) & ~cells == 0]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def word_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact counts of the unigrams in ``keys``, in input order."""
        unigram_keys = keys[is_unigram(keys)]
        if not len(self.words):
            return np.zeros(len(unigram_keys), np.int64)
        indices = np.searchsorted(self.words[:-1], unigram_keys)
        return np.where(self.words[indices] == unigram_keys, self.counts[indices], 0)
