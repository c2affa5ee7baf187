"""Deterministic, exact-size sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.ordering import number_rows

# The language service's monthly quota covers three analyses of about this many postings.
DEFAULT_SIZE = 1500
DEFAULT_SEED = 42

_MIN_HASH_VALUE = -(2**63)
_HASH_RANGE = 2**64 - 1


def draw_sample(
    df: DataFrame,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
    key: str = "ingest_seq",
    or_fewer: bool = False,
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, regardless of row order or partitioning.

    Selects the rows with the lowest seeded hashes of the unique ``key``. A hash threshold first
    filters the input to slightly more than ``size`` candidates, so the full table is never sorted
    or shuffled. A size above the row count raises ``ValueError`` unless ``or_fewer`` is set.
    """
    row_count = df.count()
    if size < 0 or (size > row_count and not or_fewer):
        raise ValueError(f"cannot draw {size} of {row_count} rows")
    hashed_df = df.withColumn("_ticket", F.xxhash64(F.lit(seed), key))
    oversample_size = size + 6 * math.isqrt(size) + 30
    while True:
        threshold = _MIN_HASH_VALUE + _HASH_RANGE * min(
            oversample_size, row_count
        ) // max(row_count, 1)
        candidates_df = hashed_df.where(F.col("_ticket") <= threshold)
        ranked_df = number_rows(candidates_df, ["_ticket", key], "_draw")
        if oversample_size >= row_count or ranked_df.count() >= size:
            return ranked_df.where(F.col("_draw") <= size).drop("_ticket", "_draw")
        oversample_size *= 2
