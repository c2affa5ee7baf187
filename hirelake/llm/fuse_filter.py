"""Binary fuse filters (Graf and Lemire, 2022) over a table of 64-bit keys.

A filter is static, uses about 9 bits per key, and has no false negatives and a false positive rate
of 1/256. A key set of any size is split into shards with one filter each. Filters are built and
probed on the executors and are never collected or broadcast.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    mix_hash,
    hash_to_range,
)

KEYS_PER_SHARD = 100_000
FILTER_SCHEMA = "shard long, shards long, seed long, segment long, fingerprints binary"
ARITY = 3


def build_filters(keys_df: DataFrame) -> DataFrame:
    """Build one filter row per shard from a materialized DataFrame's uniformly hashed ``key``."""
    num_shards = max(math.ceil(keys_df.count() / KEYS_PER_SHARD), 1)

    def build_shard_filter(group: pa.Table) -> pa.Table:
        seed, segment, fingerprints = build_filter(
            group["key"].to_numpy().view(np.uint64)
        )
        shard_fields = {"shard": group["shard"][0].as_py(), "shards": num_shards}
        filter_fields = {
            "seed": seed,
            "segment": segment,
            "fingerprints": fingerprints.tobytes(),
        }
        return pa.Table.from_pylist([shard_fields | filter_fields])

    sharded_df = keys_df.select("key", F.pmod("key", F.lit(num_shards)).alias("shard"))
    return map_groups(sharded_df, ["shard"], build_shard_filter, FILTER_SCHEMA)


def probe_filters(keys_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return the keys the filters may contain, given a materialized DataFrame of distinct keys."""
    num_shards = filters_df.agg(F.max("shards")).first()[0] or 1
    blocks_per_shard = max(math.ceil(keys_df.count() / num_shards / KEYS_PER_SHARD), 1)
    key_blocks_df = keys_df.groupBy(
        F.pmod("key", F.lit(num_shards)).alias("shard"),
        F.pmod(F.xxhash64("key"), F.lit(blocks_per_shard)).alias("block"),
    ).agg(F.collect_list("key").alias("keys"))
    return map_batches(
        key_blocks_df.join(filters_df, "shard"), _probe_blocks, "key long"
    )


def _probe_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for keys, seed, segment, fingerprint_bytes in zip(
            batch["keys"], batch["seed"], batch["segment"], batch["fingerprints"]
        ):
            probe_keys = keys.values.to_numpy()
            fingerprints = np.frombuffer(fingerprint_bytes.as_buffer(), np.uint8)
            hit_mask = might_contain(
                probe_keys.view(np.uint64), seed.as_py(), segment.as_py(), fingerprints
            )
            yield pa.record_batch({"key": probe_keys[hit_mask]})


def build_filter(keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Build a filter of the given keys and return its seed, segment length and fingerprints."""
    keys = np.unique(keys)
    # Sizing formulas from the paper for arity 3.
    log_num_keys = math.log(max(len(keys), 2))
    segment = 2 ** min(int(log_num_keys / math.log(3.33) + 2.25), 16)
    capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_num_keys)
    for seed in count():
        size = (max(math.ceil(capacity / segment), ARITY) + seed // 4) * segment
        cells, key_fingerprints = _compute_cells_and_fingerprints(
            keys, seed, segment, size
        )
        if (layers := _peel(cells, size)) is not None:
            fingerprints = np.zeros(size, np.uint8)
            for peeled, free_cells in reversed(layers):
                other_cells_xor = np.bitwise_xor.reduce(
                    fingerprints[cells[peeled]], axis=1
                )
                fingerprints[free_cells] = key_fingerprints[peeled] ^ other_cells_xor
            return seed, segment, fingerprints


def might_contain(
    keys: np.ndarray, seed: int, segment: int, fingerprints: np.ndarray
) -> np.ndarray:
    """Test membership by checking whether the XOR of each key's three cells equals its fingerprint."""
    cells, key_fingerprints = _compute_cells_and_fingerprints(
        keys, seed, segment, len(fingerprints)
    )
    return np.bitwise_xor.reduce(fingerprints[cells], axis=1) == key_fingerprints


def _compute_cells_and_fingerprints(
    keys: np.ndarray, seed: int, segment: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell indices in three consecutive segments, and its 8-bit fingerprint."""
    hashes = mix_hash(keys, seed)
    segment_indices = hash_to_range(hashes, size // segment - ARITY + 1)[
        :, None
    ] + np.arange(ARITY)
    cell_offsets = (
        mix_hash(hashes).view(np.uint16).reshape(-1, 4)[:, :ARITY].astype(np.int64)
        % segment
    )
    return segment_indices * segment + cell_offsets, hashes.astype(np.uint8)


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys into layers, giving each key a cell no later key uses. Return None on failure."""
    degrees = np.zeros(size, np.int64)
    key_index_sums = np.zeros(size, np.int64)

    def update_degrees(key_indices: np.ndarray, sign: int) -> np.ndarray:
        affected_cells = cells[key_indices].ravel()
        np.add.at(degrees, affected_cells, sign)
        np.add.at(key_index_sums, affected_cells, sign * np.repeat(key_indices, ARITY))
        return affected_cells[degrees[affected_cells] == 1]

    layers = []
    singleton_cells = update_degrees(np.arange(len(cells)), 1)
    while len(singleton_cells):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((peeled, singleton_cells[first_indices]))
        singleton_cells = update_degrees(peeled, -1)
    return None if degrees.any() else layers
