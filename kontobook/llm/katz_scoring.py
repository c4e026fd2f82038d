"""Score texts with a Katz backoff model whose n-gram counts are kept in partitioned tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lower-cases A-Z and makes all white space spaces.
_PLAIN = bytes.maketrans(bytes([*range(65, 91), *range(9, 14)]), bytes(range(97, 123)) + b" " * 5)
_END = b" \xff "  # stands for the end of a text; no text in UTF-8 holds this byte
_MIX = np.uint64(0x9E3779B97F4A7C15)
_RARE = 1 << 48  # numbers of common words are below, those of other words are hashes above
#: Bytes of text that are hashed together.
_STRETCH = 1 << 18
#: Counts up to this one are discounted.
DISCOUNTED = 5


def good_turing(few: np.ndarray) -> np.ndarray:
    """Share of its count that an n-gram seen 0, 1, ... ``DISCOUNTED`` times keeps.

    ``few[r]`` is the number of n-grams seen ``r`` times, up to ``DISCOUNTED + 1``.
    Katz's formula; where the numbers are too small for it to give a share
    between 0 and 1, half a count is taken off.
    """
    kept = np.ones(DISCOUNTED + 1)
    common = (DISCOUNTED + 1) * few[-1] / max(few[1], 1)
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * few[r + 1] / max(r * few[r], 1)
        share = (turing - common) / (1 - common) if common < 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return kept


def reserve(total: np.ndarray | float, held: np.ndarray | float) -> np.ndarray:
    """Share of the probability for what wasn't seen: what discounts leave, and half a count at least."""
    return np.maximum(1 - held / total, 0.5 / total)


def _kept(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    return counts * np.where(counts > DISCOUNTED, 1.0, shares[np.minimum(counts, DISCOUNTED)])


def _none(kind: type = float) -> np.ndarray:
    return field(default_factory=lambda: np.zeros(0, kind))


@dataclass
class KatzModel:
    """What every task needs; its size is bounded, as all but the most common words and pairs stay in the tables at ``path``.

    Common words are numbered by falling count. What a known word or pair adds
    to a text's score is its gain.
    """

    path: str
    parts: int
    tokens: int
    distinct: int
    hashes: np.ndarray  # of the common words, ascending
    numbers: np.ndarray  # of the same words
    counts: np.ndarray  # of the common words, by number; so are gains and after
    word_shares: np.ndarray
    word_total: float = 1.0  # what the words' discounted counts are divided by
    unknown: float = 1.0  # probability of all unknown words together
    pair_shares: np.ndarray = _none()
    gains: np.ndarray = _none()
    after: np.ndarray = _none()  # what the gains of pairs lack, by their first word
    pairs: np.ndarray = _none(np.int64)  # the common ones, ascending
    pair_gains: np.ndarray = _none()

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Unigram model by a known word's count."""
        return _kept(counts, self.word_shares) / self.word_total


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    base = int(_MIX)
    factors = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64).repeat(n, axis=1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end after each text, and the number of tokens of each text.

    A word's hash is a polynomial of its bytes, taken from running sums over the whole text.
    """
    text = b" " + _END.join([*((t or "").encode("utf-8", "replace") for t in texts), b""]).translate(_PLAIN)
    words, ends, at = [], [], 0
    while at < len(text):
        stop = text.find(b" ", at + _STRETCH)
        stop = len(text) if stop < 0 else stop
        data = np.frombuffer(text, np.uint8, stop - at, at)
        edges = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
        first, last = edges[::2], edges[1::2] - 1
        up, down = _powers(1 << len(data).bit_length())
        sums = np.cumsum(data * up[: len(data)])
        keys = (sums[last] - sums[first - 1]) * down[first] + (last - first).astype(np.uint64)
        words.append((_mixed(_mixed(keys)) >> np.uint64(16)).view(np.int64) | _RARE)
        ends.append(data[first] == 255)
        at = stop
    return np.concatenate(words), np.diff(np.flatnonzero(np.concatenate(ends)), prepend=-1)


def _blocks(batches: Iterator[pa.RecordBatch], tokens: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, word hashes and token numbers of documents, in blocks of about ``tokens`` tokens."""
    held, size = [], 0
    for batch in batches:
        ids, texts = np.asarray(batch.column(0)), batch.column(1)
        for at in range(0, len(ids), 64):
            words, lengths = _tokens(texts.slice(at, 64).to_pylist())
            held.append((ids[at : at + 64], words, lengths))
            size += len(words)
            if size >= tokens:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the keys in a sorted array; -1 where they are missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of words."""
    return _mixed(before.view(np.uint64) * _MIX + words.view(np.uint64)).view(np.int64)


def _numbered(words: np.ndarray, model: KatzModel) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the different words, ascending, and the place of each word among them."""
    known, at = np.unique(words, return_inverse=True)
    place = _find(model.hashes, known)
    known[place >= 0] = model.numbers[place[place >= 0]]
    known, moved = np.unique(known, return_inverse=True)
    return known, moved[at]


def _part(before: np.ndarray, words: np.ndarray, parts: int) -> np.ndarray:
    """All pairs that begin with a rare word are in its part, with those of common words before it; others are spread."""
    key = np.where(before >= _RARE, before, np.where(words >= _RARE, words, before << 31 | words))
    return ((key.view(np.uint64) * _MIX >> np.uint64(33)) % np.uint64(parts)).astype(np.uint16 if parts <= 65536 else np.int64)


def _slices(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with the places at which it does, in order."""
    if len(part):
        order = np.argsort(part, kind="stable")
        for places in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            yield int(part[places[0]]), places


def _pack(*columns: np.ndarray) -> bytes:
    """Arrays in few bytes: the lowest bytes of all numbers lie together, then the next ones, and so on."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns]
    head = " ".join(f"{c.dtype.char}{len(c)}" for c in columns)
    return f"{head}\n".encode() + pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unpack(data: bytes) -> list[np.ndarray]:
    head, _, body = data.partition(b"\n")
    kinds = [(np.dtype(c[:1]), int(c[1:])) for c in head.decode().split(" ")]
    planes = np.frombuffer(pa.decompress(body, sum(k.itemsize * n for k, n in kinds), "zstd", asbytes=True), np.uint8)
    columns, at = [], 0
    for kind, n in kinds:
        own = planes[at : at + kind.itemsize * n].reshape(kind.itemsize, n)
        columns.append(np.ascontiguousarray(own.T).view(kind).reshape(n))
        at += own.size
    return columns


def _joined(packed: pa.ChunkedArray) -> list[np.ndarray]:
    """The arrays of several rows behind each other."""
    return [np.concatenate(c) for c in zip(*[_unpack(row.as_py()) for row in packed])]


def fit_katz(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", common: int = 1 << 20, part_tokens: int = 1 << 20
) -> KatzModel:
    """Counts words and bigrams of all documents, and stores them below ``path``.

    A-Z is lower-cased; words stand between spaces, tabs and line breaks; the end
    of a text is a token, and it also stands before the first word. Null texts
    are empty. Every word has bigrams and a backoff weight of its own. Words and
    pairs that are at least one in ``common`` tokens are known to every task, so
    no part has to answer for them; this changes no score. An empty table gives
    a model in which every word is unknown.

    Rare words are known by 48-bit hashes. Each task adds up its documents'
    n-grams before they are shuffled, and packs them into one row for each part.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _blocks(batches):
            word, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.mode(
        "overwrite"
    ).parquet(f"{path}/words")
    words = spark.read.schema("word long, n long").parquet(f"{path}/words")
    tokens, distinct = words.agg(F.sum("n"), F.count("word")).first()
    tokens = tokens or 0
    few = np.zeros(DISCOUNTED + 2)
    for r, n in words.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect():
        few[r] = n
    end = int(_tokens([None])[0][0])
    frequent = words.where((F.col("n") * common >= tokens) | (F.col("word") == end)).collect()
    frequent = np.array(sorted((-n, word) for word, n in frequent), dtype=np.int64).reshape(-1, 2)
    numbers = np.argsort(frequent[:, 1])
    parts = max(1, -(-tokens // part_tokens))
    model = KatzModel(path, parts, tokens, distinct, frequent[numbers, 1], numbers, -frequent[:, 0], good_turing(few))
    if tokens:
        share = F.get(F.lit(model.word_shares.tolist()), F.least(F.col("n"), F.lit(DISCOUNTED)).cast("int"))
        held = words.agg(F.sum(F.col("n") * F.when(F.col("n") > DISCOUNTED, 1.0).otherwise(share))).first()[0]
        model.unknown = float(reserve(tokens, held))
        model.word_total = held / (1 - model.unknown)
    _store_pairs(texts, model)

    # A pair of two rare words lies with the first one; the count of the second one is brought there.
    stored = spark.read.schema("part int, few array<long>, rare array<long>").parquet(f"{path}/pairs")
    stored.select("part", F.explode("rare").alias("word")).join(words, "word").groupBy("part").agg(
        F.collect_list(F.struct("word", "n")).alias("counts")
    ).write.mode("overwrite").parquet(f"{path}/counts")
    few = np.zeros(DISCOUNTED + 2)
    for r, n in stored.select(F.posexplode("few").alias("r", "n")).groupBy("r").agg(F.sum("n")).collect():
        few[r] = n
    model.pair_shares = good_turing(few)
    _add_common_gains(spark, model, common)
    return model


def _store_pairs(texts: DataFrame, model: KatzModel) -> None:
    """Counts pairs, and writes one row for each part: pairs in order, how many are seen few times, and rare second words."""
    shared, parts = texts.sparkSession.sparkContext.broadcast(model), model.parts

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _blocks(batches):
            known, at = _numbered(words, shared.value)
            # Before a text stands the end of another.
            pairs, n = np.unique(np.roll(at, 1) * len(known) + at, return_counts=True)
            before, word = known[pairs // len(known)], known[pairs % len(known)]
            rows = [(to, _pack(before[i], word[i], n[i].astype(np.int32))) for to, i in _slices(_part(before, word, parts))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary()))], ["part", "pairs"])

    def add_up(group: pa.Table) -> pa.Table:
        before, word, n = _joined(group["pairs"])
        known, at = np.unique(np.concatenate([before, word]), return_inverse=True)
        pairs, at = np.unique(at[: len(before)] * len(known) + at[len(before) :], return_inverse=True)
        before, word, n = known[pairs // len(known)], known[pairs % len(known)], np.bincount(at, n).astype(np.int64)
        few = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[: DISCOUNTED + 2]
        rare = np.unique(word[(before >= _RARE) & (word >= _RARE)])
        return pa.table({"part": group["part"][:1], "pairs": [_pack(before, word, n)], "few": [few], "rare": [rare]})

    texts.mapInArrow(count_pairs, "part int, pairs binary").groupBy("part").applyInArrow(
        add_up, "part int, pairs binary, few array<long>, rare array<long>"
    ).write.mode("overwrite").parquet(f"{model.path}/pairs")


@dataclass
class _Part:
    """The pairs of one part, in order, and the sums over those with the same first word."""

    before: np.ndarray
    word: np.ndarray
    n: np.ndarray
    gain: np.ndarray  # without what depends on the first word
    start: np.ndarray  # places at which another first word begins
    first: np.ndarray
    total: np.ndarray
    held: np.ndarray
    lower: np.ndarray


def _weigh(model: KatzModel, pairs: pa.Scalar, counts: pa.Scalar | None = None) -> _Part:
    """Weighs the pairs of one part; without ``counts``, only those with a common word are right."""
    before, word, n = _unpack(pairs.as_py())
    start = np.flatnonzero(np.append(True, np.diff(before) != 0))
    first, total = before[start], np.add.reduceat(n, start)
    # A rare word's count is that of all pairs after it, if they are here.
    own = first >= _RARE
    known, known_counts = first[own], total[own]
    if counts is not None and counts.is_valid:
        known = np.concatenate([known, np.asarray(counts.values.field("word"))])
        known_counts = np.concatenate([known_counts, np.asarray(counts.values.field("n"))])
    order = np.argsort(known)
    rare = word >= _RARE
    count = np.empty_like(n)
    count[~rare] = model.counts[word[~rare]]
    count[rare] = known_counts[order][_find(known[order], word[rare])]
    kept, alone = _kept(n, model.pair_shares), model.word_probability(count)
    held, lower = np.add.reduceat(kept, start), np.add.reduceat(alone, start)
    return _Part(before, word, n, np.log10(kept / alone), start, first, total, held, lower)


def _add_common_gains(spark: SparkSession, model: KatzModel, common: int) -> None:
    """Adds the gains of common words and pairs to the model; each word's backoff weight makes the probabilities after it add up to 1."""
    shared = spark.sparkContext.broadcast(model)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in batch["pairs"]:
                part = _weigh(shared.value, pairs)
                usual = part.first < _RARE
                often = part.n * common >= shared.value.tokens
                keys = np.concatenate([part.first[usual], part.before[often] << 31 | part.word[often]])
                one = np.repeat([False, True], [usual.sum(), often.sum()])
                held = np.concatenate([part.held[usual], part.gain[often]])
                lower = np.concatenate([part.lower[usual], np.zeros(often.sum())])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (one, keys, held, lower)], ["pair", "key", "held", "lower"])

    stored = spark.read.schema("pairs binary").parquet(f"{model.path}/pairs")
    found = stored.mapInArrow(sums, "pair boolean, key long, held double, lower double")
    rows = found.groupBy("pair", "key").agg(F.sum("held"), F.sum("lower")).toArrow()
    pair, key, held, lower = (np.asarray(c) for c in rows.columns)
    order, pair = np.argsort(key), pair.astype(bool)
    words, pairs = order[~pair[order]], order[pair[order]]
    weight, model.after = _backoff(model.counts, held[words], lower[words])
    model.gains = np.log10(model.word_probability(model.counts) / model.unknown) + weight
    model.pairs = key[pairs]
    model.pair_gains = held[pairs] + model.after[key[pairs] >> 31]


def _backoff(total: np.ndarray, held: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 of words' backoff weights, and what the gains of pairs after them lack.

    ``lower`` is the probability by the unigram model of all words seen after each.
    """
    left = reserve(total, held)
    weight = np.log10(left / (1 - lower))
    return weight, np.log10((1 - left) / held) - weight


def score_texts(docs: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every document, its end included.

    Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens whose word was
    learned), ``base_score`` (words alone, one added to each count) and
    ``score`` (Katz). Rows with equal ids are added up; null ids are left out;
    null texts are empty.

    A token's probability is its bigram's discounted share or else the backoff
    weight of the word before it times that of the word alone, which is its own
    discounted share or else that of unknown words. In logarithms this is a sum:
    every token counts as unknown at first, and each known word and pair adds
    its gain. Words and pairs travel to the part that holds their counts; only
    sums for each document come back.
    """
    spark = docs.sparkSession
    shared, parts = spark.sparkContext.broadcast(model), model.parts

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kinds = {"part": pa.int32(), "block": pa.int64(), "asked": pa.binary(), "sums": pa.binary()}
        for ids, words, lengths in _blocks(batches):
            size = len(ids)
            known, at = _numbered(words, model)
            words, owner = known[at], np.repeat(np.arange(size, dtype=np.int32), lengths)
            usual, asker = words[words < _RARE], owner[words < _RARE]
            n_known = np.bincount(asker, minlength=size)
            base = np.bincount(asker, np.log10(model.counts + 1.0)[usual], size) - lengths * np.log10(model.tokens + model.distinct + 1)
            score = np.bincount(asker, model.gains[usual], size) + lengths * np.log10(model.unknown)

            # Pairs in order are found faster and take less room.
            pairs = np.roll(at, 1) * len(known) + at
            order = np.argsort(pairs)
            before, word, owner = known[pairs[order] // len(known)], words[order], owner[order]
            place = _find(model.pairs, np.where((before | word) < _RARE, before << 31 | word, -1))
            here = place >= 0
            score += np.bincount(owner[here], model.pair_gains[place[here]], size)
            before, word, owner = before[~here], word[~here], owner[~here]

            rows = [(int(ids[0]) % parts, int(ids[0]), None, _pack(ids, lengths, n_known, base, score))]
            for to, i in _slices(_part(before, word, parts)):
                # Documents are numbered anew in each row, which keeps the numbers short.
                present = np.flatnonzero(np.bincount(owner[i], minlength=size))
                number = np.searchsorted(present, owner[i]).astype(np.int32)
                rows.append((to, int(ids[0]), _pack(ids[present], before[i], word[i], number), None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        """For each row that asks, the sums of its documents.

        A pair that begins with a rare word also asks for that word: the next token, or the end, is always in the same text.
        """
        keys = first = counts = np.zeros(0, np.int64)
        gains = alone = np.zeros(0)
        if stored.num_rows and asked.num_rows:
            part = _weigh(shared.value, stored["pairs"][0], stored["counts"][0])
            own = part.first >= _RARE
            first, counts, after = part.first[own], part.total[own], np.empty(len(part.first))
            after[~own] = shared.value.after[part.first[~own]]
            weight, after[own] = _backoff(counts, part.held[own], part.lower[own])
            alone = np.log10(shared.value.word_probability(counts) / shared.value.unknown) + weight
            keys = _pair_keys(part.before, part.word)
            order = np.argsort(keys)
            keys, gains = keys[order], (part.gain + np.repeat(after, np.diff(np.append(part.start, len(keys)))))[order]
        sums = []
        for question, known in zip(asked["asked"], asked["sums"]):
            if known.is_valid:
                sums.append(known.as_py())
                continue
            ids, before, word, owner = _unpack(question.as_py())
            pair, single = _find(keys, _pair_keys(before, word)), _find(first, before)
            by_pair = np.bincount(owner[pair >= 0], gains[pair[pair >= 0]], len(ids))
            owner, single = owner[single >= 0], single[single >= 0]
            score = by_pair + np.bincount(owner, alone[single], len(ids))
            base = np.bincount(owner, np.log10(counts[single] + 1.0), len(ids))
            n_known = np.bincount(owner, minlength=len(ids)).astype(np.int32)
            sums.append(_pack(ids, np.zeros(len(ids), np.int8), n_known, base, score.astype(np.float32)))
        return pa.table({"block": asked["block"].cast(pa.int64()), "sums": pa.array(sums, pa.binary())})

    def by_document(block: pa.Table) -> pa.Table:
        ids, *sums = _joined(block["sums"])
        ids, places = np.unique(ids, return_inverse=True)
        sums = [np.bincount(places, c, len(ids)) for c in sums]
        return pa.table([ids, *[x.astype(np.int64) for x in sums[:2]], *sums[2:]], names=["id", *columns])

    columns = ["n_tokens", "n_known", "base_score", "score"]
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    asked = texts.mapInArrow(ask, "part int, block long, asked binary, sums binary")
    stored = spark.read.schema("part int, pairs binary").parquet(f"{model.path}/pairs")
    counts = spark.read.schema("part int, counts array<struct<word: long, n: long>>").parquet(f"{model.path}/counts")
    stored = stored.join(counts, "part", "left")
    answers = asked.groupBy("part").cogroup(stored.groupBy("part")).applyInArrow(answer, "block long, sums binary")
    documents = answers.groupBy("block").applyInArrow(
        by_document, "id long, n_tokens long, n_known long, base_score double, score double"
    )
    return documents.groupBy(F.col("id").alias(id_col)).agg(*[F.sum(c).alias(c) for c in columns])
