"""Join helpers that avoid shuffling text where possible and salt hot keys to mitigate skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.corpus import row_key
from hirelake.runtime import materialize, get_shuffle_partitions

BROADCAST_ROWS = 500_000
# Bloom filter size: the maximum number of 64-bit words, and the bits each key sets in one word.
SIEVE_CELLS, SIEVE_BITS = 1 << 20, 3


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of a few fixed-width columns and add a broadcast hint if it is small.

    Above ``BROADCAST_ROWS`` rows, joins fall back to a regular shuffle join with the same result.
    """
    return broadcast_if_small(materialize(lookup_df))


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Like `materialize_lookup`, but for narrow columns of an already materialized table."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


@dataclass(frozen=True)
class Shortlist:
    """A narrow, materialized lookup whose ``entries`` identify rows of a wide table by ``key``.

    A small lookup is broadcast. For a larger one, a fixed-size Bloom filter (``sieve``) is
    broadcast instead, and only the rows that pass it are shuffled for the exact join. The false
    positive rate is about 1% at 5 million entries and nearly 100% at 100 million, but does not
    affect the result.
    """

    entries: DataFrame
    key: str
    sieve: DataFrame | None

    @classmethod
    def of(cls, entries: DataFrame, key: str) -> "Shortlist":
        """Build a lookup by materializing and counting a DataFrame of a few fixed-width columns."""
        entries = materialize(entries)
        if entries.count() <= BROADCAST_ROWS:
            return cls(F.broadcast(entries), key, None)
        bloom_df = entries.groupBy(_bloom_word_index(key)).agg(
            F.bit_or(_bloom_bit_mask(key))
        )
        return cls(entries, key, materialize(bloom_df.toDF("sieve_cell", "sieve_bits")))

    def where(self, condition: str) -> "Shortlist":
        """Return a copy with the entries filtered by ``condition``."""
        return replace(self, entries=self.entries.where(condition))

    def join(
        self, df: DataFrame, how: str = "inner", left_key: str | None = None
    ) -> DataFrame:
        """Join ``df`` to the entries on ``key``, or null-safely on ``left_key`` if given."""
        on = F.col(left_key).eqNullSafe(F.col(self.key)) if left_key else self.key
        if self.sieve is None:
            return df.join(self.entries, on, how)
        key = left_key or self.key
        bloom_df = F.broadcast(self.sieve)
        all_bits_set = F.col("sieve_bits").bitwiseAND(
            _bloom_bit_mask(key)
        ) == _bloom_bit_mask(key)
        might_match = (_bloom_word_index(key) == F.col("sieve_cell")) & all_bits_set
        joined_df = df.join(bloom_df, might_match, "left_semi").join(
            self.entries, on, how
        )
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(
            df.join(bloom_df, might_match, "left_anti"), allowMissingColumns=True
        )


def _bloom_word_index(key: str) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("cell")), F.lit(SIEVE_CELLS))


def _bloom_bit_mask(key: str) -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({key}, {seed}) & 63))"
        for seed in range(SIEVE_BITS)
    )
    return F.expr(" | ".join(bit_exprs))


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return the ``row`` key, with all columns in a ``document`` struct to avoid name clashes."""
    return documents.select(row_key(), F.struct("*").alias("document"))


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = F.lit(get_shuffle_partitions(df.sparkSession))
    return df.withColumn("salt", F.pmod(F.xxhash64(spread_by), num_salts))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on skewed keys with salting, replicating each lookup row only for the salts in use."""
    salted_df = _with_salt(df, spread_by)
    replicated_df = lookup_df.join(salted_df.select(*on, "salt").distinct(), list(on))
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, **aggregates: tuple[Callable, Column | str]
) -> DataFrame:
    """Add window-style group aggregates to each row without moving a whole group to one partition.

    Each aggregate is ``(function, value)``, where the function is ``sum``, ``min`` or ``max``.
    """
    salted_df = _with_salt(df, spread_by)
    window = Window.partitionBy(key)
    partial_aggs_df = salted_df.groupBy(key, "salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    final_aggs = {
        name: agg_func(name).over(window) for name, (agg_func, _) in aggregates.items()
    }
    return salted_df.join(partial_aggs_df.withColumns(final_aggs), [key, "salt"]).drop(
        "salt"
    )
