"""Incremental exact deduplication of a corpus ingested in batches.

Each batch becomes an immutable snapshot with binary fuse filters of the texts it introduced. The
next batch's digests are probed against those filters. Only filter hits are joined to the snapshots'
digest buckets and compared byte for byte. Duplicates within a batch are grouped separately. A new,
unique text only needs to be hashed.

Texts are equal if they are identical after removing ASCII whitespace. Null is treated as empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm import fuse_filter
from hirelake.llm.corpus import WHITE_SPACE, row_key, sanitize_text
from hirelake.llm.joins import (
    Shortlist,
    with_row_key,
    salted_join,
    with_group_aggregates,
)
from hirelake.runtime import materialize, new_scratch_path, union_all, write_table


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch of ``documents`` and its deduplication index.

    ``members`` has one entry per row, where ``original`` is the first occurrence of its text in
    this or an earlier snapshot. ``filters`` hold the keys of this snapshot's originals.
    """

    documents: DataFrame
    members: DataFrame
    filters: DataFrame

    @classmethod
    def open(cls, documents: DataFrame, path: str) -> "Snapshot":
        """Load a snapshot from the index `build_dedup_snapshot` wrote to ``path`` for ``documents``."""
        read_parquet = documents.sparkSession.read.parquet
        return cls(
            documents, read_parquet(f"{path}/members"), read_parquet(f"{path}/filters")
        )


def build_dedup_snapshot(
    batch: DataFrame,
    previous_snapshots: Sequence[Snapshot] = (),
    path: str | None = None,
) -> Snapshot:
    """Match a batch (doc_id, text) against itself and previous snapshots, and write its index."""
    path = path or new_scratch_path(batch.sparkSession)
    rows_df = batch.select(
        row_key(),
        _digest().alias("digest"),
        F.length(sanitize_text()).alias("n_points"),
    )
    rows_df = materialize(rows_df.withColumn("key", F.xxhash64("digest")))
    key_counts_df = materialize(rows_df.groupBy("key").count())

    candidate_keys_df = key_counts_df.where("count > 1").select("key")
    if previous_snapshots:
        probe_results_df = union_all(
            fuse_filter.probe_filters(key_counts_df, snapshot.filters)
            for snapshot in previous_snapshots
        )
        filter_hits_df = materialize(probe_results_df)
        candidate_keys_df = candidate_keys_df.union(filter_hits_df).distinct()
    candidates_df = salted_join(rows_df, candidate_keys_df, ["key"], "row", "left_semi")
    candidates_df = materialize(_join_content(candidates_df, batch))

    groups_df = candidates_df.groupBy("key", "content").agg(
        F.min("row").alias("original")
    )
    if previous_snapshots:
        existing_df = union_all(
            _lookup_originals(snapshot, filter_hits_df)
            for snapshot in previous_snapshots
        )
        groups_df = groups_df.join(existing_df, ["key", "content"], "left").select(
            "key", "content", F.coalesce("row", "original").alias("original")
        )
    matched_df = salted_join(candidates_df, groups_df, ["key", "content"], "row")
    members_df = rows_df.join(
        matched_df.select("row", "original").distinct(), "row", "left"
    )
    members_df = members_df.withColumn("original", F.coalesce("original", "row"))
    members_df = write_table(members_df, f"{path}/members")
    filters_df = fuse_filter.build_filters(
        members_df.where("row = original").select("key").distinct()
    )
    return Snapshot(batch, members_df, write_table(filters_df, f"{path}/filters"))


def _strip_whitespace() -> Column:
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, sanitize_text()
    )


def _digest() -> Column:
    return F.unhex(F.sha2(_strip_whitespace(), 256))


def _join_content(rows_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return (row, key, content) for the given rows, looking up their text in ``documents``."""
    shortlist = Shortlist.of(rows_df.select("row", "key").distinct(), "row")
    texts_df = shortlist.join(documents.select(row_key(), "text"))
    return texts_df.select("row", "key", _strip_whitespace().alias("content"))


def _lookup_originals(snapshot: Snapshot, filter_hits_df: DataFrame) -> DataFrame:
    """Return a snapshot's originals for the given keys. False positives match no rows."""
    originals_df = snapshot.members.where("row = original").join(
        filter_hits_df, "key", "left_semi"
    )
    return _join_content(originals_df, snapshot.documents)


def find_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256, row) for every row of the snapshots.

    Each group keeps the text with the most code points, breaking ties by smallest id, nulls last.
    Identical rows each count towards ``group_size`` and share the same ``kept`` value.
    """
    sort_key = F.struct(-F.col("n_points"), F.col("row.doc_id").isNull(), "row")
    grouped_df = with_group_aggregates(
        union_all(snapshot.members for snapshot in snapshots),
        key="original",
        spread_by="row",
        best=(F.min, sort_key),
        group_size=(F.sum, F.lit(1)),
    )
    return grouped_df.selectExpr(
        "row.doc_id",
        "best.row.doc_id AS keep_id",
        "group_size",
        "row = best.row AS kept",
        "lower(hex(digest)) AS text_sha256",
        "row",
    )


def exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Run `find_duplicate_groups` on a whole corpus, ingesting it in successive batches.

    The result does not depend on the number of batches. An empty table returns no rows, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    snapshots: list[Snapshot] = []
    for batch_index in range(batches):
        batch = documents.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_index
        )
        snapshots.append(build_dedup_snapshot(batch, tuple(snapshots)))
    return find_duplicate_groups(snapshots)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one row per text, with all columns, even if that row occurs more than once."""
    duplicates_df = (
        exact_duplicates(documents)
        .where("group_size > 1")
        .groupBy("row", "kept")
        .count()
    )
    duplicate_keys = Shortlist.of(duplicates_df.where("NOT kept OR count > 1"), "row")
    keyed_df = with_row_key(documents)
    deduplicated_df = (
        duplicate_keys.where("kept").join(keyed_df, "left_semi").dropDuplicates(["row"])
    )
    return (
        duplicate_keys.join(keyed_df, "left_anti")
        .union(deduplicated_df)
        .select("document.*")
    )
