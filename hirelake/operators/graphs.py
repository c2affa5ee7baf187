"""Iterative graph algorithms on DataFrames of undirected edges ``(a, b)``.

The graph is never collected to the driver. Lineage is truncated by checkpointing to shared storage,
so losing an executor only requires recomputing one step.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.runtime import checkpoint, materialize, get_shuffle_partitions

STEPS_PER_CHECKPOINT = 6
# Broadcast the ranks for graphs up to this many nodes to avoid shuffling edges on each iteration.
MAX_BROADCAST_NODES = 500_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    other_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", *other_columns)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of ``a`` and its neighbours.

    Edges are salted to avoid skew from high-degree nodes.
    """
    salt = F.pmod(F.xxhash64("b"), F.lit(get_shuffle_partitions(edges.sparkSession)))
    salted = edges.withColumn("share", F.struct("a", salt))
    min_node = F.least(F.min("nearest").over(Window.partitionBy("share.a")), "share.a")
    partial_mins = salted.groupBy("share").agg(F.min("b").alias("nearest"))
    return salted.join(
        partial_mins.select("share", min_node.alias("lowest")), "share"
    ).drop("share")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    The minimum nodes themselves are omitted. Alternating large-star and small-star steps (Kiveris
    et al., 2014) reconnect neighbours to smaller nodes until every component is a star. A path of
    n nodes takes about log n iterations.
    """
    oriented_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    oriented_edges = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        large_star = (
            _with_min_neighbour(symmetrize_edges(oriented_edges))
            .where("b > a")
            .selectExpr("b AS a", "lowest AS b")
        )
        small_star = _with_min_neighbour(checkpoint(large_star))
        small_star = small_star.selectExpr("IF(b = lowest, a, b) AS a", "lowest AS b")
        oriented_edges = checkpoint(small_star.distinct())
    return oriented_edges.selectExpr("a AS node", "b AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    node_stats = (
        symmetrize_edges(edges)
        .groupBy("a")
        .agg(F.count("*").alias("degree"), F.min("b").alias("b"))
    )
    return node_stats.where("b < a AND degree > 1").isEmpty()


def unscaled_page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Solve ``rank = 1 + damping * incoming_rank``, distributing rank by edge ``weight``.

    Returns each ``node`` with its number of ``neighbours`` and its ``rank`` once all ranks converge
    within the relative ``tolerance``. The graph is undirected, so Chebyshev acceleration (Golub and
    Varga, 1961) applies and cuts the number of iterations to a third.
    """
    directed_edges = symmetrize_edges(materialize(edges))
    nodes = materialize(
        directed_edges.groupBy("a").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    transitions = directed_edges.join(nodes, "a").selectExpr(
        "a", "b", "weight / strength AS share"
    )
    # Zero-weight self-loops carry each node's own ranks, so an iteration reads the ranks only once.
    transitions = materialize(
        transitions.unionByName(nodes.selectExpr("a", "a AS b", "0D AS share"))
    )

    node_count, mean_strength = nodes.agg(F.count("*"), F.avg("strength")).first()
    # Undamped rank is proportional to node strength, which makes it a good initial estimate.
    initial_rank = 1 + damping / (1 - damping) * F.col("strength") / mean_strength
    ranks = nodes.select("a", initial_rank, initial_rank, F.lit(1.0)).toDF(
        "a", "rank", "previous", "boost"
    )
    for step in count(1):
        contributions = transitions.join(
            F.broadcast(ranks) if node_count <= MAX_BROADCAST_NODES else ranks, "a"
        )
        ranks = _update_ranks(contributions, damping, is_first=step == 1)
        if step % STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
            if ranks.where(f"abs(rank - previous) > {tolerance} * abs(rank)").isEmpty():
                return ranks.join(nodes, "a").selectExpr(
                    "a AS node", "neighbours", "rank"
                )


def _update_ranks(
    contributions: DataFrame, damping: float, is_first: bool
) -> DataFrame:
    """Run one Chebyshev step, extrapolating from ``previous`` past the base update by ``boost``."""
    base_update = f"1 + {damping}D * sum(rank * share)"
    previous_rank = "max(IF(a = b, previous, NULL))"
    return contributions.groupBy(F.col("b").alias("a")).agg(
        F.expr(
            f"{previous_rank} + max(boost) * ({base_update} - {previous_rank}) AS rank"
        ),
        F.expr("max(IF(a = b, rank, NULL)) AS previous"),
        F.expr(
            f"1 / (1 - max(boost) * {damping**2 / (2 if is_first else 4)}D) AS boost"
        ),
    )
