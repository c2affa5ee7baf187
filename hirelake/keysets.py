"""Semi and anti joins that filter a wide table by key while avoiding shuffling unmatched rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.runtime import materialize

BROADCAST_KEYS = 50_000
# The Bloom filter is a table of blocks of 64-bit cells. Each key sets three bits in one cell.
CELLS_PER_BLOCK = 16
KEYS_PER_BLOCK = 64
MOST_BLOCKS = 1 << 17


@dataclass(frozen=True)
class KeySet:
    """A set of join keys. Rows match on all columns of ``keys``, and nulls never match.

    ``sieve`` is an optional Bloom filter of at most 16 MB; only rows that pass it are shuffled for
    the exact join. A saturated filter yields more false positives but does not change the result.
    """

    keys: DataFrame
    sieve: DataFrame | None = None
    blocks: int = 0

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeySet:
        """Count materialised keys, then broadcast a small set or build a Bloom filter otherwise."""
        key_count = keys_df.count()
        if key_count <= BROADCAST_KEYS:
            return cls(F.broadcast(keys_df))
        num_blocks = min(key_count // KEYS_PER_BLOCK + 1, MOST_BLOCKS)
        positions_df = keys_df.select(*_place(keys_df, num_blocks)).toDF(
            "_block_number", "cell", "bits"
        )
        cells = (
            F.expr(f"bit_or(IF(cell = {index}, bits, 0))")
            for index in range(CELLS_PER_BLOCK)
        )
        grouped_by_block = positions_df.repartition("_block_number").groupBy(
            "_block_number"
        )
        return cls(
            keys_df,
            materialize(grouped_by_block.agg(F.array(*cells).alias("_cells"))),
            num_blocks,
        )

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into candidate matches and definite non-matches."""
        if self.sieve is None:
            return self._join(df, "left_semi"), self._join(df, "left_anti")
        block_index, cell_index, bitmask = _place(self.keys, self.blocks)
        has_bits_set = F.get("_cells", cell_index).bitwiseAND(bitmask) == bitmask
        has_non_null_keys = reduce(and_, map(F.isnotnull, self.keys.columns))
        might_match = (
            (block_index == F.col("_block_number")) & has_bits_set & has_non_null_keys
        )
        return tuple(
            df.join(F.broadcast(self.sieve), might_match, how)
            for how in ("semi", "anti")
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join)."""
        candidates_df, _ = self.sift(df)
        return (
            candidates_df
            if self.sieve is None
            else self._join(candidates_df, "left_semi")
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join)."""
        candidates_df, unmatched_df = self.sift(df)
        return (
            unmatched_df
            if self.sieve is None
            else unmatched_df.unionByName(self._join(candidates_df, "left_anti"))
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.keys, self.keys.columns, how)


def _place(keys_df: DataFrame, num_blocks: int) -> tuple[Column, Column, Column]:
    """Derive a key's block index, cell index and bitmask from separate bit ranges of one hash."""
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in keys_df.schema)
    )

    def hash_slice(shift: int, modulus: int) -> Column:
        return (F.shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, hash_slice(shift, 64)) for shift in (0, 6, 12)
    )
    return (
        hash_slice(24, num_blocks),
        hash_slice(18, CELLS_PER_BLOCK),
        reduce(lambda acc, bit: acc.bitwiseOR(bit), bits),
    )
