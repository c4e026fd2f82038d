"""Near-duplicate groups of texts by SimHash fingerprints and BK-trees."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontobook.llm.group_parts import Groups, deal_into_parts
from kontobook.llm.sorted_runs import whole_groups
from kontobook.operators.components import connected_components
from kontobook.session import cut_lineage

_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z is lower-cased. A text with fewer words than a shingle is one shingle.
    A bit is set if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = _WORDS.findall((text or "").encode("utf-8", "replace").translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    hashed = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), 1 << 16):
        part = [hashed(joined[a:b], 42) for a, b in zip(starts[at:], last[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(last)).tobytes(), "big")


def with_simhash(docs: DataFrame, text_col: str, output_col: str, shingle_words: int = 4) -> DataFrame:
    """Adds the fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.withColumn(output_col, fingerprint(F.col(text_col)))


class BKTree:
    """Metric tree over 64-bit fingerprints: a child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.root: list | None = None

    def insert(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """Stored fingerprints at most ``radius`` bits away; other edges are not followed."""
        found, waiting = [], [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            distance = (node[0] ^ value).bit_count()
            if distance <= radius:
                found.append(node[0])
            waiting += [c for edge, c in node[1].items() if -radius <= edge - distance <= radius]
        return found


def fingerprint_links(prints: DataFrame, radius: int = 4, tree_size: int = 4096) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most ``radius`` bits apart into the right groups.

    ``prints`` has the distinct fingerprints as ``fp``. Bits are cut into
    ``radius + 2`` blocks: two fingerprints within the radius agree on at least
    two blocks, so they meet in a shard named by two blocks and their values.
    Every shard has its own BK-tree. A shard of more than ``tree_size``
    fingerprints is dealt into several trees, and each part of it is searched in
    every tree, so no tree outgrows a task and no link is lost. Of the links in
    a shard only those that join two of its groups are returned.
    """
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(masks, 2)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = prints.select(
        "fp",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("blocks", "value"),
    )
    keys = ["blocks", "value"]
    parts = deal_into_parts(shards, keys, "fp", tree_size)
    keys += ["high", "low"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys):
            ends = np.append(starts[1:], table.num_rows)
            several = ends - starts > 1
            fps = np.asarray(table.column("fp")).view(np.uint64).tolist()
            asks = np.asarray(table.column("asks")).tolist()
            split = (np.asarray(table.column("high")) != np.asarray(table.column("low"))).tolist()
            links: list[tuple[int, int]] = []
            for a, b in zip(starts[several].tolist(), ends[several].tolist()):
                links += _joined(fps[a:b], asks[a:b], split[a], radius)
            if links:
                pairs = np.array(links, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (
        parts.repartition(*keys)
        .sortWithinPartitions(*keys, "asks", "fp")
        .mapInArrow(search, "a long, b long")
        .distinct()
    )


def _joined(fps: list[int], asks: list[bool], split: bool, radius: int) -> list[tuple[int, int]]:
    """Links of one tree that join two groups; ``split``: only the asking part is searched for."""
    tree, groups, links = BKTree(), Groups(), []
    for fp, asking in zip(fps, asks):
        if asking or not split:
            links += groups.joining((fp, near) for near in tree.within(fp, radius))
        if not asking:
            tree.insert(fp)
    return links


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``radius`` bits. Null, empty and blank texts have fingerprint
    zero and link like any other. Repeated ids stay repeated rows; an empty
    table gives an empty result. Other columns of ``docs`` are not read.

    Copies count once: distinct fingerprints alone enter the trees, and a
    document finds its group again by its fingerprint.
    """
    marked = cut_lineage(
        with_simhash(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "fp", shingle_words)
        .select("id", "fp")
    )
    firsts = cut_lineage(marked.groupBy("fp").agg(F.min("id").alias("first")))
    links = fingerprint_links(firsts.select("fp"), radius)
    grouped = connected_components(links, "a", "b").withColumnRenamed("node", "fp")
    in_groups = firsts.join(grouped, "fp")
    smallest = in_groups.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = in_groups.join(smallest, "component").select("fp", "smallest")
    groups = firsts.join(moved, "fp", "left").select("fp", F.coalesce("smallest", "first").alias("component_id"))
    return marked.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
