"""Mix documents of several sources to target weights, with exact word quotas for every output shard."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontobook.session import cut_lineage

_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], most_passes: float) -> list[float]:
    """Targets in proportion to the weights that add up to all sizes.

    No target exceeds ``most_passes`` times its size; what is over goes to the
    others by weight, again and again until no target is above.
    """
    targets, free = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    left = float(sum(sizes))
    while free:
        each = left / sum(weights[i] for i in free)
        full = [i for i in free if each * weights[i] > most_passes * sizes[i]]
        for i in full or free:
            targets[i] = min(each * weights[i], most_passes * float(sizes[i]))
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (rows) for each shard (columns), by a splitting tree.

    Every node halves its shards and draws the left half's blocks from the
    node's without replacement: a multivariate hypergeometric draw. So shards
    differ in size by a block at most, and every source's blocks add up exactly.
    """
    if shards == 1:
        return quotas[:, None]
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.hstack([split_quotas(drawn, half, rng), split_quotas(quotas - drawn, shards - half, rng)])


def draw_mixture(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_passes: int = 3,
    shards: int = 64,
    block_words: int = 1024,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    buckets: int = 1024,
    slice_words: int = 1 << 22,
) -> tuple[DataFrame, DataFrame]:
    """Decides which words of which documents go to which output shard, and in which order.

    Returns ``draws`` (id, source, ``pass``, ``words``, ``shard``, ``slice``, ``position_key``) and ``sizes`` (id, source,
    ``size``, ``source_size``, ``target``), one row per document.

    ``weights`` repeat over the sources in code point order, null last. The mix
    is as large as the input. A source's documents stand in random order (a
    seeded hash), so each run of ``block_words`` words is a random block. Shards
    take disjoint runs of blocks, beginning anew after the last document, up to
    ``most_passes`` times. A document goes whole to the shard in whose run it
    begins; only the one at which a source's target is reached is cut, after
    ``words`` words. Sorting a shard by ``position_key`` shuffles it.

    Null and empty texts have size 0 and are never drawn; an empty table gives
    empty results. Rows with an equal id and source are one document, which is
    always taken whole.

    The driver sees one row per source. Documents are numbered in ``buckets``
    ranges of the hash, so a source with most of the rows is spread as well.
    Blocks are longer where there would be more than 500 million of them, and
    shards of more than ``slice_words`` words are written in slices.
    """
    spark = docs.sparkSession
    sized = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        )
        .groupBy("id", "source")
        .agg(F.sum("size").alias("size"), (F.count(F.lit(1)) > 1).alias("repeated"))
        .withColumn("at", F.xxhash64("id", F.lit(seed)))
    )
    bucketed = sized.withColumn("bucket", F.pmod("at", F.lit(buckets)))
    parts = cut_lineage(bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("words")))
    sources = sorted(
        ((r["source"], r["words"]) for r in parts.groupBy("source").agg(F.sum("words").alias("words")).collect()),
        key=lambda s: (s[0] is None, s[0] or ""),
    )
    sizes = [n for _, n in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sources))], most_passes)
    # The hypergeometric draw takes fewer than a billion blocks.
    while sum(sizes) / block_words > 5e8:
        block_words *= 2
    words = [round(t) for t in targets]
    slices = max(1, -(-sum(words) // (shards * slice_words)))
    quotas = np.array([-(-w // block_words) for w in words], dtype=np.int64)
    ends = split_quotas(quotas, shards, np.random.default_rng(seed)).cumsum(axis=1) if sources else []
    plan = spark.createDataFrame(
        [
            (s, n, t, [0, *(min(int(e) * block_words, w) for e in row)])
            for (s, n), t, w, row in zip(sources, targets, words, ends)
        ],
        f"source {sized.schema['source'].dataType.simpleString()}, source_size long, target double, ends array<long>",
    )
    before = parts.selectExpr(
        "source as s", "bucket as b", "sum(words) over (partition by source order by bucket) - words as before"
    )
    placed = (
        bucketed.withColumn(
            "within", F.expr("sum(size) over (partition by source, bucket order by at, id rows unbounded preceding) - size")
        )
        .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .select("id", "source", "size", "repeated", (F.col("before") + F.col("within")).alias("begin"))
    )
    planned = placed.join(F.broadcast(plan.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    taken = F.element_at("ends", -1)
    draws = (
        planned.where((F.col("size") > 0) & (F.col("begin") < taken))
        .withColumn("pass", F.explode(F.expr("sequence(0L, (element_at(ends, -1) - 1 - begin) div source_size)")))
        .withColumn("a", F.col("begin") + F.col("pass") * F.col("source_size"))
        .withColumn("shard", F.expr("size(filter(ends, e -> e <= a)) - 1"))
        .selectExpr(
            "id",
            "source",
            "pass",
            "if(repeated, size, least(size, element_at(ends, -1) - a)) as words",
            "shard",
            f"pmod(xxhash64(id, pass, {seed + 1}), {slices}) as slice",
            f"xxhash64(id, pass, {seed}) as position_key",
        )
        .withColumnRenamed("id", id_col)
    )
    return draws, planned.select(F.col("id").alias(id_col), "source", "size", "source_size", "target")


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its given word."""
    each = F.split(F.regexp_replace(text, f"^[{_SPACE}]+", ""), f"(?<=[{_SPACE}])(?=[^{_SPACE}])")
    return F.rtrim(F.array_join(F.slice(each, 1, words.cast("int")), ""))


def write_order(
    docs: DataFrame, draws: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The mix itself: the columns of ``docs`` for every draw, shard by shard in shuffled order.

    A document that a draw takes whole keeps its text as it is. Each slice of a
    shard is a random share of it.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.col(source_col).alias("row_source"))
    drawn = draws.withColumnRenamed(id_col, "id").select("id", "source", "words", "shard", "slice", "position_key")
    text = F.col("row")[text_col]
    cut = F.when(F.col("words") >= word_count(text), text).otherwise(first_words(text, F.col("words")))
    return (
        rows.join(drawn, (F.col("row_id") == F.col("id")) & F.col("row_source").eqNullSafe(F.col("source")))
        .withColumn("row", F.col("row").withField(f"`{text_col}`", cut))
        .repartition("shard", "slice")
        .sortWithinPartitions("shard", "slice", "position_key")
        .select("row.*")
    )
