"""Exact duplicates against plain comparison, on small texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from kontobook.llm.exact_dedup import BASES, exact_duplicates, fingerprints
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, n int, bytes string, prints string, keep_id string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    made = {i: " ".join(rng.choices(["one", "zwei", "trois\n", "\t", " ", "É"], k=rng.randrange(6))) for i in range(300)}
    long = "".join(rng.choices("abc é\n", k=5000))
    made |= {300: long, 301: long.replace("\n", " \t"), 302: long[:-1] + "x", 303: long, 304: None, 305: "", 306: " ", 307: "\n\n", 308: "\0"}
    return made


# Fingerprints of 3 different values leave everything to the comparison.
@pytest.mark.parametrize("bases", [BASES, ((2, 3),)])
def test_groups_match_plain_comparison(spark, texts, bases):
    rows = [(i, t, "a", i, "x", "y", "z") for i, t in texts.items()]
    frame = spark.createDataFrame(rows + rows[298:303], SCHEMA)
    found = exact_duplicates(frame, carry=["source", "n"], piece_bytes=64, bases=bases).collect()
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = [(i, min(own), len(own), i == min(own), "a", i) for own in groups.values() for i in own]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_fingerprints_do_not_depend_on_the_pieces(spark, texts):
    frame = spark.createDataFrame([(i, t or "") for i, t in texts.items()], "id long, text string").select(
        "*", F.xxhash64("text").alias("mark"), F.lit(1).alias("carried")
    )
    whole = {r.id: r.prints for r in fingerprints(frame).collect()}
    assert whole == {r.id: r.prints for r in fingerprints(frame, piece_bytes=7).collect()}
    for i, text in texts.items():
        numbers = []
        for base, prime in BASES:
            data = 0
            for byte in (text or "").encode():
                data = (data * base + byte) % prime
            numbers.append(data)
        assert whole[i] == numbers


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
