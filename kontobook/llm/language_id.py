"""Language identification with n-gram filters that hold one bit per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that are worked on at once; longer texts are read piece by piece.
PIECE = 1 << 18
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all languages, sliced by bit.

    ``slices[position, w]`` holds bit ``position`` of 64 languages' filters, so
    ANDing the rows of an n-gram's positions gives all languages that have it.
    ``false_rate`` is each language's share of unseen n-grams that pass.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_rate: np.ndarray
    ngram: int
    probes: int


def _grams(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every character n-gram that holds a letter, and the text each one is in.

    Texts are lower-cased; what isn't a letter counts as a space.
    """
    joined = "".join(f" {t} " for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    distinct, places = np.unique(codes, return_inverse=True)
    letters = np.array([chr(c).isalpha() for c in distinct])
    codes = np.where(letters, distinct, 32).astype(np.uint64)[places]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    size = len(codes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes, used = np.zeros(size, np.uint64), np.zeros(size, bool)
    for i in range(n):
        part = codes[i : i + size]
        hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        used |= part != 32
    used &= owner[:size] == owner[n - 1 :]
    return hashes[used], owner[:size][used]


def _positions(hashes: np.ndarray, probes: int, size: int) -> Iterator[np.ndarray]:
    """Filter positions of each hash; ``size`` is a power of two."""
    step = (hashes >> np.uint64(40)) | np.uint64(1)
    for i in range(probes):
        yield ((hashes + np.uint64(i) * step) & np.uint64(size - 1)).astype(np.int64)


def fit_filters(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 20_000,
    ngram: int = 4,
    per_million: float = 5.0,
    probes: int = 3,
    size_bits: int = 20,
) -> LanguageFilters:
    """Learns the filters from about ``sample_docs`` different texts of each language, or all if it has fewer.

    The sample is each language's texts with the smallest hashes, so it is the
    same on every run, rare languages are learned however large the corpus is,
    and a text with many copies counts once for each of its labels. N-grams
    are counted per language on the executors; a language holds an n-gram that
    makes up at least ``per_million`` millionths of its n-grams. Null labels and
    null texts teach nothing.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")
    )
    # Hashes are evenly spread, so a share of their range holds that share of a language's texts.
    sizes = labelled.select("lang", "hash").distinct().groupBy("lang").agg(F.count("hash").alias("texts"))
    place = F.col("hash") / 2.0**64 + 0.5
    sample = (
        labelled.join(F.broadcast(sizes), "lang")
        .where(place * F.col("texts") <= sample_docs)
        .select("lang", "text", "hash")
        .dropDuplicates(["lang", "hash"])
    )

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for _, pieces in _pieces(texts):
                    found, n = np.unique(_grams(pieces, ngram)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": n})

    counts = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # At most 1e6 / per_million n-grams of a language can reach that share.
    frequent = (
        counts.join(F.broadcast(totals), "lang")
        .where(F.col("n") * 1e6 >= F.col("total") * per_million)
        .select("lang", "gram")
        .toPandas()
    )
    languages = tuple(sorted(frequent["lang"].unique()))
    slices = np.zeros((1 << size_bits, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    filled = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        grams = frequent.loc[frequent["lang"] == lang, "gram"].to_numpy().view(np.uint64)
        bit = np.uint64(1 << (i % 64))
        for at in _positions(grams, probes, len(slices)):
            slices[at, i // 64] |= bit
        filled[i] = np.count_nonzero(slices[:, i // 64] & bit) / len(slices)
    return LanguageFilters(languages, slices, filled**probes, ngram, probes)


def _pieces(texts: pd.Series) -> Iterator[tuple[list[int], list[str]]]:
    """Lower-cased texts in lists of about ``PIECE`` characters, with their places in ``texts``."""
    places: list[int] = []
    pieces: list[str] = []
    size = 0
    for place, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            piece = text[at : at + PIECE].lower()
            places.append(place)
            pieces.append(piece)
            size += len(piece)
            if size >= PIECE:
                yield places, pieces
                places, pieces, size = [], [], 0
    if pieces:
        yield places, pieces


def language_shares(texts: pd.Series, filters: LanguageFilters) -> np.ndarray:
    """For each text and language, the share of its n-grams the language holds, less false positives."""
    counts = np.zeros((len(texts), len(filters.languages)))
    total = np.zeros(len(texts))
    for places, pieces in _pieces(texts):
        hashes, owner = _grams(pieces, filters.ngram)
        held = np.full((len(hashes), filters.slices.shape[1]), ~np.uint64(0))
        for at in _positions(hashes, filters.probes, len(filters.slices)):
            held &= filters.slices[at]
        at = np.array(places)
        np.add.at(total, at, np.bincount(owner, minlength=len(pieces)))
        for i in range(len(filters.languages)):
            has = (held[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            np.add.at(counts[:, i], at, np.bincount(owner, weights=has, minlength=len(pieces)))
    shares = counts / np.maximum(total, 1)[:, None]
    return np.clip((shares - filters.false_rate) / (1 - filters.false_rate), 0, 1)


def identify_language(text: Column, filters: LanguageFilters) -> Column:
    """Struct ``lang, score`` of a text: the language that holds most of its n-grams, and that share.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if nothing was learned. Ties go to the first language by name.
    The filters go to the executors once; their size is fixed when they are
    made (8 MB for each 64 languages at the default).
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.getActiveSession().sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        if not model.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        shares = language_shares(texts, model)
        best = shares.argmax(axis=1)
        return pd.DataFrame(
            {
                "lang": np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN),
                "score": np.where(known, shares.max(axis=1), 0.0),
            }
        )

    # Spark would evaluate a deterministic function again for every filter on its result.
    return identify.asNondeterministic()(text)
