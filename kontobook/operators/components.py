"""Connected components of a link table, for groups of names, texts or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontobook.session import cut_lineage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node for every node that has a link to another one.

    Returns ``node, component``, one row per linked node, the smallest node of
    each component included. Null ends and links of a node to itself are
    ignored; no links give no rows.

    Alternating star contraction: every node hands its larger, then its smaller
    neighbours to its smallest neighbour until only stars remain. The number of
    passes grows with the logarithm of the longest chain, no pass gathers a
    node's neighbours in one place, and each pass is checkpointed into the
    shared checkpoint folder.
    """
    a, b = F.col(left), F.col(right)
    edges = cut_lineage(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    before = None
    while (state := _signature(edges)) != before:
        before = state
        edges = cut_lineage(_small_star(_large_star(edges)))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        edges.select(F.col("v").alias("u"), F.col("u").alias("larger"))
        .join(least, "u")
        .select(F.col("larger").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m"))
    return (
        moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(least.select("u", F.col("m").alias("v")))
        .distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal link sets: their number and the sum of their hashes."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
    )
