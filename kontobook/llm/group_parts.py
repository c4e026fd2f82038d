"""Compare all rows of a group without ever gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_into_parts(rows: DataFrame, keys: list[str], id_col: str, most: int) -> DataFrame:
    """Deals groups of more than ``most`` rows into parts, and brings any two parts together once.

    Adds ``high`` and ``low``, the two parts that meet, and ``asks``: true for
    the rows of part ``low`` if it isn't ``high``. A group named by ``keys``,
    ``high`` and ``low`` has about twice ``most`` rows at the most; small groups
    have one part, which meets itself.
    """
    large = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > most)
        .select(*keys, F.ceil(F.col("n") / most).cast("int").alias("parts"))
    )
    return (
        rows.join(large, keys, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64(id_col), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("low", F.least("own", "other"))
        .withColumn("asks", F.col("own") < F.col("other"))
        .drop("parts", "own", "other")
    )


class Groups:
    """Groups that links have joined so far; tells which links are news."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def top(self, x: int) -> int:
        parent = self.parent
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    def joining(self, links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
        """Those links that join two groups which earlier links left apart."""
        new = []
        for a, b in links:
            if (x := self.top(a)) != (y := self.top(b)):
                self.parent[x] = y
                new.append((a, b))
        return new
