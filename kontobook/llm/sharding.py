"""Place rows on shards by weighted draws down a tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: region, rack, shard, weight
Place = tuple[str, str, int, float]


def draw_shard(key: Column, places: Iterable[Place]) -> Column:
    """The shard of a key: the winner of a weighted draw at each level of the tree.

    A node weighs as much as the shards below it. At each level every child
    draws ``-ln(u) / weight``, where ``u`` is a hash of the key and the child's
    name, and the smallest draw wins. A child's draw depends on nothing but its own
    weight, so after a change keys move only into subtrees that have become
    heavier, out of subtrees that have become lighter, or within such a subtree.
    Places of weight 0 get no keys; null keys draw like a value of their own.
    """
    children: dict[str, dict[str, float]] = {}
    shards: dict[str, int] = {}
    for region, rack, shard, weight in places:
        if weight <= 0:
            continue
        path = ["", region, f"{region}/{rack}", f"{region}/{rack}/{shard}"]
        shards[path[-1]] = shard
        for above, node in zip(path, path[1:]):
            below = children.setdefault(above, {})
            below[node] = below.get(node, 0.0) + weight
    if not shards:
        raise ValueError("no place has a weight above 0")
    tree = _literal_map({k: F.array(*[F.struct(F.lit(n).alias("node"), F.lit(w).alias("weight")) for n, w in v.items()])
                         for k, v in children.items()})
    node = F.lit("")
    for _ in range(3):
        node = _winner(key, F.element_at(tree, node))
    return F.element_at(_literal_map({k: F.lit(v) for k, v in shards.items()}), node)


def _winner(key: Column, options: Column) -> Column:
    def draw(option: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, option["node"]), 11) + 1) / float(1 << 53)
        return F.struct((-F.ln(u) / option["weight"]).alias("draw"), option["node"].alias("node"))

    return F.array_min(F.transform(options, draw))["node"]


def _literal_map(entries: dict[str, Column]) -> Column:
    return F.create_map(*[c for k, v in entries.items() for c in (F.lit(k), v)])


def number_in_shard(placed: DataFrame, shard_col: str, id_col: str, slot_col: str, buckets: int = 1024) -> DataFrame:
    """Adds gapless numbers from 0 within each shard, the same on every run.

    A shard's rows are numbered in ``buckets`` hash ranges, and each range
    begins where the one before it ends, so no task holds a whole shard. Rows
    that are equal in shard and id are numbered in any order, and rows without a
    shard are numbered among themselves.
    """
    rows = placed.drop(slot_col).select(
        F.struct("*").alias("row"),
        F.col(shard_col).alias("shard"),
        F.col(id_col).alias("id"),
        F.pmod(F.xxhash64(id_col), F.lit(buckets)).alias("bucket"),
    )
    begins = (
        rows.groupBy("shard", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .selectExpr("shard as s", "bucket as b", "sum(n) over (partition by shard order by bucket) - n as begin")
    )
    number = F.expr("row_number() over (partition by shard, bucket order by id) - 1")
    return (
        rows.withColumn("number", number)
        .join(begins, F.col("shard").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .select("row.*", (F.col("begin") + F.col("number")).alias(slot_col))
    )
