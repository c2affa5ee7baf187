"""Hierarchical best-fit packing of document pieces into training sequences.

Pieces are hash-partitioned into groups of bounded size, and each group is packed by best-fit
decreasing. Nearly full bins are final. Underfull bins become items at the next level of a merge
tree: each level repacks the bins of ``fan_in`` groups together, until one group remains.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import map_groups
from hirelake.llm.tokenizing import tokenize_into_pieces
from hirelake.runtime import materialize

PIECE_ORDER = ("doc_id", "piece", "ids_crc32")
PLACEMENT_SCHEMA = "sequence_id long, offset long, residual long"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. A sequence holds ``capacity`` tokens; fill ratio ``nearly_full`` is final."""

    capacity: int = 1024
    nearly_full: float = 0.99
    group_items: int = 50_000
    fan_in: int = 8

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError("need a positive capacity, and 2 <= fan_in <= group_items")


def pack_documents(
    documents: DataFrame,
    eos_token_id: int,
    packing: PackingConfig = PackingConfig(),
    tokenizer_file: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Split (doc_id, text) with `tokenize_into_pieces`, and add ``sequence_id`` and ``offset``.

    Every row is packed: a null or empty text yields only the EOS token, duplicate rows are packed
    separately, and null ids are preserved. Empty input returns no rows; other columns are ignored.
    """
    pieces = tokenize_into_pieces(
        documents, packing.capacity, eos_token_id, tokenizer_file, with_ids
    )
    return pack_pieces(pieces, packing)


def pack_pieces(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces. The result is deterministic."""
    pieces = materialize(pieces)
    n_groups = max(math.ceil(pieces.count() / packing.group_items), 1)
    grouped = pieces.withColumn(
        "group", F.pmod(F.xxhash64(*PIECE_ORDER), F.lit(n_groups))
    )
    levels = [_pack_level(grouped, packing)]
    while n_groups > 1:
        n_groups = math.ceil(n_groups / packing.fan_in)
        underfull = levels[-1].where("residual IS NOT NULL")
        items = underfull.selectExpr(
            "sequence_id AS bin",
            "residual AS length",
            f"group DIV {packing.fan_in} AS group",
        )
        levels.append(_pack_level(items, packing))

    packed = levels.pop()
    for level in reversed(levels):
        bin_mapping = packed.selectExpr(
            "bin AS sequence_id", "sequence_id AS target", "offset AS shift"
        )
        remapped_cols = {
            "sequence_id": F.coalesce("target", "sequence_id"),
            "offset": F.col("offset") + F.coalesce("shift", F.lit(0)),
        }
        packed = level.join(bin_mapping, "sequence_id", "left").withColumns(
            remapped_cols
        )
    return packed.select(*pieces.columns, "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build (sequence_id, ids, doc_ids, offsets) training rows from pieces packed with token ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", F.flatten("parts.ids"), "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _pack_level(items: DataFrame, packing: PackingConfig) -> DataFrame:
    item_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in items.dtypes)
    pack = partial(_pack_group, packing=packing)
    return materialize(
        map_groups(items, ["group"], pack, f"{item_schema}, {PLACEMENT_SCHEMA}")
    )


def _pack_group(items: pa.Table, packing: PackingConfig) -> pa.Table:
    """Pack one group. The first item of each non-final bin stores the bin size in ``residual``."""
    items_are_bins = "bin" in items.column_names
    tiebreakers = [
        (name, "ascending") for name in (["bin"] if items_are_bins else PIECE_ORDER)
    ]
    items = items.sort_by([("length", "descending"), *tiebreakers])
    lengths = items["length"].to_numpy()
    bins, offsets = pack_best_fit(lengths.tolist(), packing.capacity)
    bin_sizes = np.bincount(bins, lengths).astype(np.int64)
    first_items = np.flatnonzero(offsets == 0)
    if items_are_bins:
        sequence_ids = items["bin"].to_numpy()[first_items]
    else:
        sequence_ids = (items["group"][0].as_py() << 32) + np.arange(len(bin_sizes))

    # Best fit leaves at most one bin half empty, and every merge needs such a bin. Promoting only
    # the emptiest bins gives the next level all the space it can use and keeps its groups bounded.
    emptiest = np.argsort(bin_sizes, kind="stable")[
        : packing.group_items // packing.fan_in
    ]
    is_final = np.ones(len(lengths), bool)
    is_final[first_items[emptiest]] = (
        bin_sizes[emptiest] >= packing.nearly_full * packing.capacity
    )
    return (
        items.append_column("sequence_id", pa.array(sequence_ids[bins]))
        .append_column("offset", pa.array(offsets))
        .append_column("residual", pa.array(bin_sizes[bins], mask=is_final))
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item in order to the fullest bin it fits in, and return the bins and offsets."""
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    bins, offsets, n_bins = [], [], 0
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bins, np.int64), np.array(offsets, np.int64)
