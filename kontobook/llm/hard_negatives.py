"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontobook.session import cut_lineage

#: Into how many segments vectors are cut, from coarse to fine.
LEVELS = (1, 4, 16)
_GROUP = ["width", "block", "part"]


def summarise(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each vector's segments, both times the root of a segment's length.

    The inner product of two vectors is the product of their means, give or take
    the product of their deviations.
    """
    cut = vectors.reshape(len(vectors), segments, -1)
    root = np.sqrt(cut.shape[2])
    return cut.mean(axis=2) * root, cut.std(axis=2) * root


def _padded(column: pa.Array, width: int) -> np.ndarray:
    """The column's vectors, with zeros up to a multiple of the finest segments' number."""
    vectors = np.zeros((len(column), -(-width // LEVELS[-1]) * LEVELS[-1]))
    vectors[:, :width] = np.asarray(column.flatten(), dtype=np.float64).reshape(-1, width)
    return vectors


class Search:
    """The ``most`` best rows so far for each of a block of queries, while rows come in."""

    def __init__(self, queries: pa.Table, width: int, most: int, same_label: bool) -> None:
        self.queries = queries.sort_by("label")  # neighbours look at the same rows
        self.width, self.most, self.same_label = width, most, same_label
        self.anchor, self.label, self.low, self.high = (
            np.asarray(self.queries[c].combine_chunks()) for c in ("id", "label", "low", "high")
        )
        self.vectors = _padded(self.queries["vector"].combine_chunks(), width)
        self.summaries = [summarise(self.vectors, n) for n in LEVELS]
        self.scores = np.full((len(queries), most), -np.inf)
        self.ids = np.zeros((len(queries), most), dtype=np.int64)

    def add(self, rows: pa.RecordBatch) -> None:
        ids, labels = np.asarray(rows.column("id")), np.asarray(rows.column("label"))
        vectors = _padded(rows.column("vector"), self.width)
        summaries = [summarise(vectors, n) for n in LEVELS]
        for at in range(0, len(self.anchor), 256):
            self._compare(slice(at, at + 256), ids, labels, vectors, summaries)

    def _compare(self, own: slice, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summaries: list) -> None:
        # Only rows that reach the last of the best so far can still count.
        least = np.maximum(self.low[own], self.scores[own, -1])[:, None]
        high = self.high[own][:, None]
        open_ = (labels == self.label[own][:, None]) == self.same_label
        open_ &= ids != self.anchor[own][:, None]
        rows = np.arange(len(ids))
        for (mean, deviation), (means, deviations) in zip(self.summaries, summaries):
            some = open_.any(axis=0)
            rows, open_ = rows[some], open_[:, some]
            middle, spread = mean[own] @ means[rows].T, deviation[own] @ deviations[rows].T
            spread += 1e-9 * (np.abs(middle) + spread) + 1e-9  # rounding
            open_ &= (middle + spread >= least) & (middle - spread <= high)
        some = open_.any(axis=0)
        rows, open_ = rows[some], open_[:, some]
        if not len(rows):
            return
        scores = self.vectors[own] @ vectors[rows].T
        scores[~(open_ & (scores >= least) & (scores <= high))] = -np.inf
        if len(rows) > self.most:
            least = np.partition(scores, -self.most, axis=1)[:, -self.most, None]
        query, row = np.nonzero((scores >= least) & (scores > -np.inf))
        hit = np.unique(query)
        # The old best rows and the new ones, best first; equal scores by id.
        queries = np.concatenate([np.repeat(hit, self.most), query])
        ids = np.concatenate([self.ids[own][hit].ravel(), ids[rows[row]]])
        scores = np.concatenate([self.scores[own][hit].ravel(), scores[query, row]])
        order = np.lexsort((ids, -scores, queries))
        rank = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        best = order[rank < self.most]
        self.ids[own.start + hit] = ids[best].reshape(-1, self.most)
        self.scores[own.start + hit] = scores[best].reshape(-1, self.most)

    def result(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores > -np.inf)
        asked = self.queries.select(["id", "positive"]).take(pa.array(query)).combine_chunks()
        columns = [c.combine_chunks() for c in asked.columns]
        columns += [pa.array(self.ids[query, place]), pa.array(self.scores[query, place])]
        return pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "id", "score"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Pieces of batches that belong to one group and are all queries or all rows."""
    for batch in batches:
        keys = np.column_stack([np.asarray(batch.column(c)) for c in [*_GROUP, "is_row"]]).astype(np.int64)
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            yield tuple(keys[a].tolist()), batch.slice(a, b - a)


def best_rows(
    queries: DataFrame, rows: DataFrame, most: int, same_label: bool, block_queries: int = 1 << 14, part_rows: int = 1 << 18
) -> DataFrame:
    """For each query, the ``most`` rows with the highest inner products between ``low`` and ``high``.

    ``queries`` (id, positive, label, vector, low, high) and ``rows`` (id, label,
    vector) may be of any number. Queries are dealt into blocks and rows into
    parts, and each block meets each part in one task, which holds the queries
    and lets the rows stream by. Returns anchor_id, positive_id, id, score, rank.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-queries.count() // block_queries))
    n = rows.count()
    parts = max(1, -(-n // part_rows), min(2 * cores, n // 4096))
    dealt = rows.select(
        F.size("vector").alias("width"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
        F.lit(True).alias("is_row"),
        "id",
        F.lit(None).cast("long").alias("positive"),
        "label",
        F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
        "vector",
    )
    asking = queries.select(
        F.size("vector").alias("width"),
        F.pmod(F.xxhash64("id", "positive"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.lit(False).alias("is_row"),
        *["id", "positive", "label", "low", "high", "vector"],
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, found = None, [], None
        for (*key, is_row), run in _runs(batches):
            if key != group:
                if found:
                    yield found.result()
                group, held, found = key, [], None
            if not is_row:
                held.append(run)
            elif held:
                found = found or Search(pa.Table.from_batches(held), key[0], most, same_label)
                found.add(run)
        if found:
            yield found.result()

    best = (
        asking.union(dealt)
        .repartition(*_GROUP)
        .sortWithinPartitions(*_GROUP, "is_row")
        .mapInArrow(search, "anchor_id long, positive_id long, id long, score double")
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that don't come too close.

    ``anchors`` is a condition on ``rows``. A score is the inner product with the
    anchor; equal scores are ordered by id. An anchor's positives are its
    ``positives`` best rows of the same label, itself left out. Their negatives
    are the ``negatives`` best rows of other labels whose scores lie between the
    two ``percent`` of the positive's score, both included. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score (doubles;
    exact for whole numbers below 2**53).

    Rows without an id or label, and vectors that are null, empty or hold null
    or non-finite numbers, take no part. Vectors of different lengths never
    meet. Rows with an equal id are one row, the least by label and vector. An
    anchor without a positive, and a positive without negatives, give no rows,
    nor does an empty table.

    Vectors are cut into segments, first one, then ever more. Mean and deviation
    of two vectors' segments bound their score; only rows whose bounds leave a
    chance to be among the best are looked at in finer segments, and the last
    ones are scored.
    """
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    marked = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(label_col).alias("label"),
        vector.cast("array<double>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    usable = cut_lineage(marked.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"))
    asking = usable.where("anchor").select("id", "label", "vector")
    no_bound = [F.lit(-float("inf")).alias("low"), F.lit(float("inf")).alias("high")]
    near = cut_lineage(
        best_rows(asking.select("*", F.lit(0).cast("long").alias("positive"), *no_bound), usable, positives, True).select(
            F.col("anchor_id").alias("id"), F.col("id").alias("positive"), F.col("score").alias("positive_score")
        )
    )
    bounds = [(F.col("positive_score") * p / 100).alias(c) for p, c in zip(percent, ("low", "high"))]
    found = best_rows(near.join(asking, "id").select("*", *bounds), usable, negatives, False)
    scores = near.select(F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "positive_score")
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
