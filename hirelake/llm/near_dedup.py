"""Near-duplicate clustering with SuperMinHash, LSH banding, exact verification and union-find.

Buckets are never expanded into all pairs, and their size is not capped:

1. Documents with identical shingle sets are deduplicated to one representative.
2. A shingle unique to one candidate cannot be in any intersection. This bounds the size of the sets
   that candidate can match, and prunes the many candidates that share only a common passage.
3. The remaining candidates are verified against one leader per bucket, and the resulting edges are
   merged into connected components.
4. A member outside its leader's component is unmatched (a "stray" in column names). Unmatched
   members are compared with the rest of their bucket in bounded-size tiles that emit only edges.

Every edge between documents that share a bucket is therefore found directly or by transitivity.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hirelake.llm import superminhash
from hirelake.llm.batches import (
    to_list_array,
    from_list_array,
    map_groups,
    map_texts,
    owners,
)
from hirelake.llm.corpus import doc_id_as_long, sanitize_text
from hirelake.llm.joins import (
    Shortlist,
    broadcast_if_small,
    with_row_key,
    materialize_lookup,
    salted_join,
    with_group_aggregates,
)
from hirelake.llm.union_find import find_component_roots
from hirelake.runtime import materialize

# Approximate number of shingles, and approximate maximum number of sets, on each side of a tile.
TILE_SHINGLES = 400_000
SETS_PER_TILE = 1_000
TILE_COLUMNS = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match when the Jaccard similarity of their shingle sets is at least ``percent``.

    With the default bands, the false negative rate is about 1 in 200,000 at exactly 75% similarity
    and below 1 in ten billion at 85%. A lower threshold needs more bands or fewer rows per band.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4

    def holds(self, common, size, other_size):
        """Check whether sets sharing ``common`` shingles match. Accepts columns or arrays."""
        return 100 * common >= self.percent * (size + other_size - common)

    def reach(self, size: Column, n_shared: Column) -> Column:
        """Return the size of the largest possible match for a set sharing ``n_shared`` shingles."""
        return F.floor((100 + self.percent) * n_shared / self.percent) - size


def near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Edges are verified on the full sets of 64-bit shingle hashes. Rows with a null or wordless text
    match nothing, nor do rows with a null id, whose component is null; both are kept. Rows with the
    same id get the same result. Empty input returns no rows; other columns are ignored.
    """
    texts = documents.select(doc_id_as_long().alias("node"), sanitize_text())
    schema = "node long, size long, digest binary, buckets array<long>"
    sketches = materialize(
        map_texts(texts, partial(_compute_sketches, likeness=likeness), schema)
    )

    eligible = sketches.where("size > 0 AND node IS NOT NULL")
    duplicates = with_group_aggregates(
        eligible, "digest", "node", first=(F.min, "node")
    )
    duplicates = materialize_lookup(
        duplicates.where("node != first").select("node", "digest", "first")
    )
    deduplicated = eligible.join(duplicates, ["node", "digest"], "left_anti")

    candidate_ids = Shortlist.of(_find_candidate_nodes(deduplicated, likeness), "node")
    candidates, candidate_texts = (
        candidate_ids.join(df, "left_semi") for df in (deduplicated, texts)
    )
    schema = "node long, shingles array<long>"
    shingle_sets = materialize(
        map_texts(
            candidate_texts, partial(_compute_shingles, likeness=likeness), schema
        )
    )

    members = materialize(_get_bucket_members(candidates, shingle_sets, likeness))
    roots = find_component_roots(_find_leader_edges(members, shingle_sets, likeness))
    edges = _find_cross_component_edges(members, roots, shingle_sets, likeness)
    roots = find_component_roots(
        edges.union(roots).union(duplicates.select("node", "first"))
    )
    return sketches.join(roots, "node", "left").selectExpr(
        "node AS doc_id",
        "size AS n_shingles",
        "coalesce(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows `near_duplicates` keeps, with all columns. Duplicate rows appear once."""
    id_counts = near_duplicates(documents, likeness).groupBy("doc_id", "kept").count()
    duplicate_ids = Shortlist.of(id_counts.where("NOT kept OR count > 1"), "doc_id")
    rows = with_row_key(documents)
    deduplicated = (
        duplicate_ids.where("kept")
        .join(rows, "left_semi", "row.doc_id")
        .dropDuplicates(["row"])
    )
    return (
        duplicate_ids.join(rows, "left_anti", "row.doc_id")
        .union(deduplicated)
        .select("document.*")
    )


def _compute_sketches(rows: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    shingles, offsets = superminhash.compute_shingle_hashes(
        rows["text"], likeness.shingle_words
    )
    signatures = superminhash.compute_signatures(
        shingles, offsets, likeness.bands * likeness.band_rows
    )
    buckets = superminhash.compute_band_keys(signatures, likeness.bands)
    return {
        "node": rows["node"],
        "size": np.diff(offsets),
        "digest": [
            xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
        ],
        "buckets": to_list_array(
            buckets.ravel(), np.arange(len(offsets)) * likeness.bands
        ),
    }


def _compute_shingles(rows: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    shingles, offsets = superminhash.compute_shingle_hashes(
        rows["text"], likeness.shingle_words
    )
    return {
        "node": rows["node"],
        "shingles": to_list_array(shingles.view(np.int64), offsets),
    }


def _with_unique_value_count(
    nodes: DataFrame, values_df: DataFrame, array_col: str
) -> DataFrame:
    """Add ``own``: the number of ``array_col`` values unique to each node in ``values_df``."""
    by_value = values_df.select("node", F.explode(array_col).alias("value")).groupBy(
        "value"
    )
    unique_values = by_value.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).where("node = last")
    unique_counts = unique_values.groupBy("node").agg(F.count("*").alias("own"))
    return nodes.join(unique_counts, "node", "left").fillna(0, ["own"])


def _find_candidate_nodes(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the nodes that share a bucket with another node."""
    unique_counts = _with_unique_value_count(
        sketches.select("node"), sketches, "buckets"
    )
    return unique_counts.where(F.col("own") != likeness.bands).select("node")


def _get_bucket_members(
    candidates: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (bucket, node, size, leader) for members whose size bounds allow a match in the bucket.

    The leader is the member with the lowest fraction of unique shingles, such as the original
    among edited copies.
    """
    size = F.col("size")
    max_match_size = F.col("reach")
    members = (
        _with_unique_value_count(candidates, shingle_sets, "shingles")
        .withColumn("reach", likeness.reach(size, size - F.col("own")))
        .where(100 * max_match_size >= likeness.percent * size)
        .select(F.explode("buckets").alias("bucket"), "node", "size", "reach")
    )
    members = with_group_aggregates(
        materialize(members),
        key="bucket",
        spread_by="node",
        mates=(F.sum, F.lit(1)),
        least_size=(F.min, size),
        most_reach=(F.max, max_match_size),
        best=(F.min, F.struct(-max_match_size / size, "node")),
    )
    eligible = members.where("mates > 1 AND reach >= least_size AND size <= most_reach")
    return eligible.selectExpr("bucket", "node", "size", "best.node AS leader")


def _select_shingle_sets(nodes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Filter the shingle sets to the given nodes, so a later join does not shuffle all of them."""
    return shingle_sets.join(
        broadcast_if_small(nodes.toDF("node")), "node", "left_semi"
    )


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    pairs = materialize(
        members.where("node != leader").select("node", "leader").distinct()
    )
    leader_sets = _select_shingle_sets(
        pairs.select("leader").distinct(), shingle_sets
    ).toDF("leader", "leading")
    joined = salted_join(pairs, leader_sets, ["leader"], "node")
    joined = joined.join(
        _select_shingle_sets(pairs.select("node"), shingle_sets), "node"
    )
    array_cols = (F.array_intersect("shingles", "leading"), "shingles", "leading")
    is_similar = likeness.holds(
        *(F.size(array_col).cast("long") for array_col in array_cols)
    )
    return joined.where(is_similar).selectExpr("node AS a", "leader AS b")


def _find_cross_component_edges(
    members: DataFrame,
    roots: DataFrame,
    shingle_sets: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return edges between components that are still disconnected after the leader comparisons.

    Buckets whose leaders are in the same component form one comparison group (``circle``), so two
    sets that collide in many bands are compared only once.
    """
    labeled = salted_join(
        members, roots.toDF("leader", "circle"), ["leader"], "node", "left"
    )
    labeled = labeled.join(roots, "node", "left").selectExpr(
        "bucket",
        "node",
        "size",
        "coalesce(root, node) AS root",
        "coalesce(circle, leader) AS circle",
    )
    labeled = materialize(labeled)
    is_unmatched = F.col("root") != F.col("circle")
    unresolved_buckets = labeled.where(is_unmatched).select("bucket").distinct()
    groups = salted_join(labeled, unresolved_buckets, ["bucket"], "node", "left_semi")
    groups = materialize(groups.drop("bucket").distinct())
    shingle_sets = _select_shingle_sets(groups.select("node"), shingle_sets)

    weight = F.greatest(F.col("size"), F.lit(TILE_SHINGLES // SETS_PER_TILE))
    groups = with_group_aggregates(
        groups,
        key="circle",
        spread_by="node",
        stray_load=(F.sum, F.when(is_unmatched, weight)),
        load=(F.sum, weight),
    )
    node_row, all_rows = _compute_tile_indices("stray_load")
    node_column, all_columns = _compute_tile_indices("load")
    unmatched_tiles = F.transform(
        all_columns, lambda column: _build_tile_assignment(node_row, column, True)
    )
    member_tiles = F.transform(
        all_rows, lambda row: _build_tile_assignment(row, node_column, False)
    )
    assignments = F.when(
        is_unmatched, F.concat(unmatched_tiles, member_tiles)
    ).otherwise(member_tiles)
    tiles = groups.join(shingle_sets, "node").select(
        "circle", "root", "shingles", F.inline(assignments)
    )
    compare = partial(_compare_tile, likeness=likeness)
    return map_groups(
        tiles, ["circle", "tile_row", "tile_column"], compare, "a long, b long"
    )


def _compute_tile_indices(load: str) -> tuple[Column, Column]:
    """Return a node's index along one axis of its group's tile grid, and all indices on that axis."""
    n_tiles = F.ceil(F.col(load) / TILE_SHINGLES)
    return F.pmod(F.xxhash64("node"), n_tiles), F.sequence(
        F.lit(0).cast("long"), n_tiles - 1
    )


def _build_tile_assignment(row: Column, column: Column, is_unmatched: bool) -> Column:
    return F.struct(
        row.alias("tile_row"),
        column.alias("tile_column"),
        F.lit(is_unmatched).alias("as_stray"),
    )


def _compare_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return one edge per component pair in which an unmatched node is similar to a group member."""
    shingles, offsets = from_list_array(tile["shingles"])
    roots = tile["root"].to_numpy()
    is_unmatched = tile["as_stray"].to_numpy()
    sizes = np.diff(offsets)
    row_idx = owners(offsets)
    # Only shingles that occur in at least two components get a column in the incidence matrix.
    _, first_idx, inverse = np.unique(shingles, return_index=True, return_inverse=True)
    spans_components = (
        np.bincount(inverse, roots[row_idx] != roots[row_idx[first_idx]][inverse]) > 0
    )
    mask = spans_components[inverse]
    row_idx = row_idx[mask]
    col_idx = (np.cumsum(spans_components) - 1)[inverse[mask]]

    overlap = np.zeros((is_unmatched.sum(), (~is_unmatched).sum()), np.int64)
    n_columns = spans_components.sum()
    for start in range(0, n_columns, TILE_COLUMNS):
        in_chunk = (col_idx >= start) & (col_idx < start + TILE_COLUMNS)
        incidence = np.zeros(
            (len(roots), min(TILE_COLUMNS, n_columns - start)), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += (incidence[is_unmatched] @ incidence[~is_unmatched].T).astype(
            np.int64
        )
    left, right = np.nonzero(
        likeness.holds(overlap, sizes[is_unmatched, None], sizes[~is_unmatched])
    )
    edges = pa.table({"a": roots[is_unmatched][left], "b": roots[~is_unmatched][right]})
    return edges.group_by(["a", "b"], use_threads=False).aggregate([])
