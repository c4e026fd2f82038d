"""Exact duplicates among texts of any length, by fingerprints that add up from those of their pieces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontobook.session import cut_lineage

#: A text's bytes are the digits of a number in each of these bases, taken modulo the prime beside it.
BASES = ((1_000_003_769, (1 << 31) - 1), (1_471_036_861, (1 << 31) - 19))
#: Texts with equal values here are compared.
PRINT = ["bytes", "prints"]


def with_single_spaces(text: Column) -> Column:
    """The text with each run of spaces, tabs and line breaks replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def pieces(text: Column, size: int) -> Column:
    """The text's bytes in pieces of at most ``size``, each with its number and the number of bytes after it."""
    last = F.floor(F.greatest(F.octet_length(text) - 1, F.lit(0)) / size).cast("int")
    return F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(
            i.alias("number"),
            F.substring(text.cast("binary"), i * size + 1, F.lit(size)).alias("piece"),
            F.greatest(F.octet_length(text) - (i + 1) * size, F.lit(0)).alias("after"),
        ),
    )


def powers(base: int, prime: int, number: int) -> np.ndarray:
    """The base's powers modulo the prime, from ``number - 1`` down to 0."""
    found = [1]
    for _ in range(number - 1):
        found.append(found[-1] * base % prime)
    return np.array(found[::-1], dtype=np.int64)


def fingerprints(texts: DataFrame, piece_bytes: int = 1 << 16, bases: Sequence[tuple[int, int]] = BASES) -> DataFrame:
    """``bytes`` and ``prints`` of each text, beside ``id``, ``mark`` and ``carried``.

    Pieces are hashed on their own, wherever they lie. Each hash is shifted by
    the length of what follows the piece, and the sum is the text's fingerprint.
    Rows that repeat an id and a text are one document.
    """
    cut = texts.select(
        "id", "mark", "carried", F.octet_length("text").cast("long").alias("bytes"), F.inline(pieces(F.col("text"), piece_bytes))
    )

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [(powers(base, prime, piece_bytes), base, prime) for base, prime in bases]
        for batch in batches:
            shares = []
            for piece, after in zip(batch.column("piece"), batch.column("after").to_pylist()):
                digits = np.frombuffer(piece.as_py(), np.uint8).astype(np.int64)
                for table, base, prime in tables:
                    own = int(digits @ table[piece_bytes - len(digits) :]) % prime
                    shares.append(own * pow(base, after, prime) % prime)
            shares = np.array(shares, dtype=np.int64).reshape(-1, len(bases))
            kept = batch.select(["id", "mark", "carried", "bytes", "number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, shares.T.copy())], [*kept.schema.names, *names])

    names = [f"share_{i}" for i in range(len(bases))]
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in cut.schema if f.name not in ("piece", "after")]
    # A document that n rows repeat has each piece n times.
    sums = [F.expr(f"sum({n}) div count_if(number = 0) % {prime}") for n, (_, prime) in zip(names, bases)]
    return (
        cut.mapInArrow(hash_pieces, ", ".join([*kinds, *[f"{n} long" for n in names]]))
        .groupBy("id", "mark", "bytes")
        .agg(F.array(*sums).alias("prints"), F.first("carried").alias("carried"))
    )


def _with_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Joins rows with their groups. Groups of a thousandth of all rows, so a thousand at most, are broadcast."""
    large = F.col("group_size") * 1000 >= total
    frequent = F.broadcast(groups.where(large))
    others = rows.join(frequent.select(*PRINT), PRINT, "left_anti")
    return rows.join(frequent, PRINT).unionByName(others.join(groups.where(~large), PRINT))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    piece_bytes: int = 1 << 16,
    bases: Sequence[tuple[int, int]] = BASES,
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and the (narrow) columns ``carry``.

    Texts are equal if they are so after with_single_spaces. Of equal texts the
    document with the smallest id is kept. Rows with an equal id and equal texts
    are one document. Null texts count as empty; rows without an id are counted,
    but kept only where no other row has the text. An empty table gives no rows.

    Texts with equal fingerprints are compared piece by piece: all copies of a
    piece are equal if the least and the greatest are. That takes one pair of
    pieces for each task and group, however many copies there are. Should texts
    with one fingerprint differ, they are grouped by the texts themselves.
    """
    text = with_single_spaces(F.col(text_col))
    texts = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("carried")
    ).withColumn("mark", F.xxhash64("text"))
    found = cut_lineage(fingerprints(texts, piece_bytes, bases))
    groups = found.groupBy(*PRINT).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = _with_groups(found, groups, found.count())

    shared = grouped.where(F.col("group_size") > 1).select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), *PRINT)
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))
    copies = texts.select("id", "mark", "text").join(shared, same).drop("_id", "_mark")
    differing = cut_lineage(
        copies.select(*PRINT, F.inline(pieces(F.col("text"), piece_bytes)))
        .groupBy(*PRINT, "number")
        .agg((F.min("piece") != F.max("piece")).alias("differ"))
        .where("differ")
        .select(*PRINT)
        .distinct()
    )
    if not differing.isEmpty():
        collided = copies.join(differing, PRINT, "left_semi").dropDuplicates(["id", "mark"])
        exact = collided.groupBy(*PRINT, "text").agg(F.min("id").alias("keep"), F.count(F.lit(1)).alias("size"))
        exact = collided.join(exact, [*PRINT, "text"]).select(
            F.col("id").alias("_id"), F.col("mark").alias("_mark"), "keep", "size"
        )
        grouped = grouped.join(exact, same, "left").select(
            "id",
            F.when(F.col("size").isNull(), F.col("keep_id")).otherwise(F.col("keep")).alias("keep_id"),
            F.coalesce("size", "group_size").alias("group_size"),
            "carried",
        )
    return grouped.select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("group_size").cast("long").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col(f"carried.{c}").alias(c) for c in carry],
    )
