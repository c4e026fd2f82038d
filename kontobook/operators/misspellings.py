"""Names that are probably misspellings of more frequent ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontobook.session import cut_lineage

#: Names of at least this many characters may differ in two of them.
LONG = 8


def _without_letters(name: str) -> str:
    """SQL for hashes of the name and of all that is left of it without one character or, if it is long, two."""
    places = f"sequence(1, length({name}))"
    one = f"concat(left({name}, i - 1), substr({name}, i + 1))"
    two = f"concat(left({name}, i - 1), substr({name}, i + 1, j - i - 1), substr({name}, j + 1))"
    single = f"transform({places}, i -> xxhash64({one}))"
    double = f"flatten(transform({places}, i -> transform(filter({places}, j -> j > i), j -> xxhash64({two}))))"
    longer = f"if(length({name}) >= {LONG}, {double}, cast(array() as array<bigint>))"
    return f"array_distinct(concat(array(xxhash64({name})), {single}, {longer}))"


def likely_names(names: DataFrame) -> DataFrame:
    """For each name (partner_key, n_rows) that has a close one with more rows: the likeliest of those.

    Names are close if one character has to be inserted, deleted or replaced, or
    two where both have eight characters or more. The closest counts, then the
    one with the most rows, then the first. Empty names are left out.

    Close names have a rest in common once as many characters are taken from
    both. So only names that share a rest are compared, not all pairs. A name
    has about half the square of its length of rests.
    """
    names = cut_lineage(names.where(F.col("partner_key") != "").select("partner_key", "n_rows"))
    rests = names.select("partner_key", "n_rows", F.explode(F.expr(_without_letters("partner_key"))).alias("rest"))
    others = rests.select("rest", F.col("partner_key").alias("likely_key"), F.col("n_rows").alias("likely_rows"))
    pairs = rests.join(others, "rest").where(F.col("n_rows") < F.col("likely_rows")).drop("rest").distinct()
    both_long = F.least(F.length("partner_key"), F.length("likely_key")) >= LONG
    close = pairs.withColumn("distance", F.levenshtein("partner_key", "likely_key")).where(
        F.col("distance") <= F.when(both_long, 2).otherwise(1)
    )
    best = F.min(F.struct("distance", (-F.col("likely_rows")).alias("rows"), "likely_key")).alias("b")
    return close.groupBy("partner_key", "n_rows").agg(best).select(
        "partner_key",
        "n_rows",
        F.col("b.likely_key").alias("likely_key"),
        (-F.col("b.rows")).alias("likely_rows"),
        F.col("b.distance").cast("int").alias("distance"),
    )
