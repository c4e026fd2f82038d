"""Bottom-k sketches of word shingles: small fingerprints that can be merged and compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128


def shingle_sketch(text: Column, shingle_words: int = 5, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes of a text's word shingles, ascending.

    Words stand between spaces, tabs and line breaks; A-Z is lower-cased. A text
    with fewer words than a shingle is one shingle; null and blank texts have
    an empty sketch.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(
        F.array(words),
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            bottom(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle_words - 1), F.lit(1))),
                    lambda i: F.xxhash64(F.slice(w, i, shingle_words)),
                ),
                size,
            )
        ),
    )[0]


def bottom(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge_sketches(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return bottom(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both: 1 for two empty sketches, 0 for one."""
    both = merge_sketches(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    share = (F.element_at(sketch, -1).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too, from 0 to 1; 1 if ``a`` has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge_sketches(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """The sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
