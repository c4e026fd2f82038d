"""Near-duplicate vectors by a subspace pigeonhole join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontobook.llm.group_parts import Groups, deal_into_parts
from kontobook.llm.sorted_runs import whole_groups
from kontobook.operators.components import connected_components
from kontobook.session import cut_lineage


def rotate(vectors: np.ndarray, least: int = 1) -> np.ndarray:
    """Unit vectors after a fixed random rotation that spreads every direction over all dimensions.

    Signs flipped at random, then a Walsh-Hadamard transform, so the result for
    a vector doesn't depend on the rows beside it. Dimensions are padded to a
    power of two, and to ``least`` of them.
    """
    width = max(least, 1 << (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    out *= np.random.default_rng(11).choice([-1.0, 1.0], width)
    step = 1
    while step < width:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), -1)
        step *= 2
    return out / np.sqrt(width)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def near_pairs(vectors: np.ndarray, guests: np.ndarray, split: int, block: int, blocks: int, cosine: float) -> np.ndarray:
    """Row pairs with at least this cosine that block ``block`` is the first to bring together.

    Pairs of two guests belong to another cell. ``split``: pairs are one row
    before it and one from it on; 0: all pairs.
    """
    budget = (2 - 2 * cosine) / blocks * (1 + 1e-9) + 1e-12
    turned = rotate(vectors, blocks).reshape(len(vectors), blocks, -1)
    own = turned[:, block]
    squares = np.einsum("ij,ij->i", own, own)
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    found = [np.empty((0, 2), dtype=np.int64)]
    for at in range(0, split or len(vectors), 256):
        rows = slice(at, min(at + 256, split or len(vectors)))
        first = split or at
        near = squares[rows, None] + squares[None, first:] - 2 * own[rows] @ own[first:].T <= budget + 1e-9
        a, b = np.nonzero(near)
        a, b = a + at, b + first
        a, b = (x[(a < b) & ~(guests[a] & guests[b])] for x in (a, b))
        for part in range(0, len(a), 1 << 16):
            x, y = a[part : part + (1 << 16)], b[part : part + (1 << 16)]
            gaps = ((turned[x] - turned[y]) ** 2).sum(axis=2) <= budget
            likeness = np.einsum("ij,ij->i", vectors[x], vectors[y]) / (lengths[x] * lengths[y])
            keep = (gaps.argmax(axis=1) == block) & gaps[:, block] & (likeness >= cosine)
            found.append(np.column_stack([x[keep], y[keep]]))
    return np.concatenate(found)


def near_duplicate_vectors(
    rows: DataFrame,
    cosine: float = 0.98,
    blocks: int = 4,
    cell_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their labels are equal and their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts a vector's links,
    ``component_id`` is the smallest id reachable over links, and the vector with
    that id is ``kept``. Vectors that are null, empty or zero, or hold null or
    non-finite numbers, and rows without a label, link with nothing. Vectors of
    different lengths are never compared. An empty table gives no rows.

    Rotated unit vectors are cut into ``blocks`` blocks of dimensions. If two
    vectors are within the squared distance ``2 - 2 * cosine``, then in some
    block they are within that block's share of it. So each block is range-joined
    on its own, in cells along its first dimension, and what it finds is checked
    on the whole vectors. A pair counts in the first block that finds it. Equal
    vectors enter the join once, with their number; a cell of more than
    ``cell_rows`` vectors is dealt into parts. Tasks return counts and the links
    that join groups, never all pairs.
    """
    vector = F.col(vector_col)
    usable = (
        F.col(label_col).isNotNull()
        & F.exists(vector, lambda x: x != 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    marked = rows.select(
        F.col(id_col).alias("id"),
        F.col(label_col).alias("label"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
        vector.alias("vector"),
    ).withColumn("copy", F.struct(F.xxhash64("label", "vector"), F.xxhash64(F.lit(1), "vector", "label")))
    distinct = cut_lineage(
        marked.where("usable")
        .groupBy("copy")
        .agg(
            F.min("id").alias("id"),
            F.count(F.lit(1)).alias("n"),
            F.first("label").cast("string").alias("label"),
            F.first("vector").alias("vector"),
        )
    )
    reach = np.sqrt((2 - 2 * cosine) / blocks) * (1 + 1e-6)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch.column("width"))
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                turned = rotate(_matrix(part.column("vector")), blocks)
                if turned.shape[1] % blocks:
                    raise ValueError(f"{turned.shape[1]} dimensions can't be cut into {blocks} blocks")
                for block in range(blocks):
                    at = turned[:, block * (turned.shape[1] // blocks)] / (2 * reach)
                    home = np.floor(at).astype(np.int32)
                    # Those within reach of the next cell visit it; two visitors meet at home.
                    visits = np.flatnonzero(np.floor(at + 0.5).astype(np.int32) > home)
                    for which, cell, guest in ((np.arange(len(at)), home, False), (visits, home[visits] + 1, True)):
                        yield pa.RecordBatch.from_arrays(
                            [
                                *part.take(pa.array(which)).columns,
                                pa.array(np.full(len(which), block, np.int32)),
                                pa.array(cell.astype(np.int32)),
                                pa.array(np.full(len(which), guest)),
                            ],
                            [*part.schema.names, "block", "cell", "guest"],
                        )

    kind = distinct.schema["vector"].dataType.simpleString()
    keys = ["label", "width", "block", "cell"]
    placed = distinct.select("id", "n", "label", F.size("vector").alias("width"), "vector").mapInArrow(
        cells, f"id long, n long, label string, width int, vector {kind}, block int, cell int, guest boolean"
    )
    parts = deal_into_parts(placed, keys, "id", cell_rows)
    keys += ["high", "low"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys):
            for a, b in zip(starts, [*starts[1:], table.num_rows]):
                group = table.slice(a, b - a)
                if len(group) < 2:
                    continue
                ids, n = np.asarray(group.column("id")), np.asarray(group.column("n"))
                split = 0
                if group.column("high")[0] != group.column("low")[0]:
                    split = int(np.count_nonzero(~np.asarray(group.column("asks"))))
                    if split in (0, len(group)):
                        continue
                pairs = near_pairs(
                    _matrix(group.column("vector")), np.asarray(group.column("guest")), split,
                    group.column("block")[0].as_py(), blocks, cosine,
                )
                if not len(pairs):
                    continue
                x, y = pairs.T
                links = np.bincount(x, n[y], len(ids)) + np.bincount(y, n[x], len(ids))
                some = links > 0
                new = np.array(Groups().joining(zip(ids[x].tolist(), ids[y].tolist())))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([ids[some], new[:, 0]])),
                        pa.array([None] * int(some.sum()) + new[:, 1].tolist(), pa.int64()),
                        pa.array(np.concatenate([links[some].astype(np.int64), np.zeros(len(new), np.int64)])),
                    ],
                    ["id", "other", "links"],
                )

    found = cut_lineage(
        parts.repartition(*keys).sortWithinPartitions(*keys, "asks").mapInArrow(join, "id long, other long, links long")
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null"), "id", "other")
    classes = (
        distinct.select("copy", "id", "n")
        .join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "copy",
            (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    lone = F.when(F.col("usable"), F.col("copy"))
    result = marked.select("id", lone.alias("copy")).join(classes, "copy", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
