"""Word shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from hirelake.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix_hash,
    owners,
    concat_ranges,
    hash_to_range,
)
from hirelake.llm.words import hash_words

EMPTY_SLOT = np.iinfo(np.uint64).max
FRACTION_BITS = 48


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit ``width``-word shingle hashes and their offsets.

    A text shorter than ``width`` words yields one shingle, and a text without words yields none.
    """
    word_hashes, word_offsets = hash_words(texts)
    lengths = np.diff(word_offsets)
    # Zero-pad each text so that short texts fill a window and shingles never span two texts.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes
    windows = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        windows = (
            windows * np.uint64(GOLDEN_RATIO_64) + padded[shift : shift + len(windows)]
        )

    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    shingles = windows[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a SuperMinHash signature of ``num_slots`` values for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element permutes the slots independently, and its candidate value for its ``rank``-th slot
    is that rank plus a random fraction. One element is therefore unlikely to hold the minimum in
    many slots, which lowers the variance. All elements advance one rank at a time, and a set stops
    early once its slots are filled, since a higher rank cannot lower any minimum. A long text thus
    needs only one hash per element.
    """
    signatures = np.full((len(offsets) - 1, num_slots), EMPTY_SLOT)
    set_idx = owners(offsets)
    permutations = None
    perm_idx = None
    for rank in range(num_slots):
        if not len(elements):
            break
        hashes = mix_hash(elements, rank)
        slot = swap_idx = rank + hash_to_range(hashes, num_slots - rank)
        if rank:
            slot = permutations[perm_idx, swap_idx]
            permutations[perm_idx, swap_idx] = permutations[perm_idx, rank]
        candidate = mix_hash(hashes) >> np.uint64(64 - FRACTION_BITS) | np.uint64(
            rank << FRACTION_BITS
        )
        np.minimum.at(signatures.reshape(-1), set_idx * num_slots + slot, candidate)

        is_active = (signatures == EMPTY_SLOT).any(axis=1)[set_idx]
        elements = elements[is_active]
        set_idx = set_idx[is_active]
        if rank:
            perm_idx = perm_idx[is_active]
        else:
            # Allocate Fisher-Yates state only for the elements still active after the first rank.
            perm_idx = np.arange(len(elements))
            slots = np.arange(num_slots, dtype=np.min_scalar_type(num_slots))
            permutations = np.tile(slots, (len(elements), 1))
            permutations[perm_idx, swap_idx[is_active]] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket key per signature and band. Equal keys mean the whole band matches."""
    keys = np.tile(
        mix_hash(np.arange(num_bands, dtype=np.uint64)), (len(signatures), 1)
    )
    for row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix_hash(keys ^ row)
    return keys.view(np.int64)
