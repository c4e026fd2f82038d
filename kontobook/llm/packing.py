"""Pack tokenised examples into training sequences under several limits at once."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECES = "id {}, start long, length long, doc_tokens long, sequence_id long, offset long, loss_tokens long, ids binary"


#: A word and the punctuation after it, which the tokenizer takes apart.
_PUNCTUATED = re.compile(r"([^\W\d_]+)([,.;:!?*$%&#]+)")
#: Byte-level vocabularies write a byte as its Latin-1 character, or from 256 on if that isn't printable.
_PRINTED = [b for b in range(256) if chr(b).isprintable() and b != 32]
_BYTES = {b: chr(b) for b in _PRINTED} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTED)
}


def _plain_word(text: str) -> str:
    """The word in lower case if the tokenizer takes it whole: nothing but letters, and not changed by normalising."""
    if text.isascii():
        return text.lower() if text.isalpha() else ""
    lower = "".join(map(str.lower, text))
    return lower if lower.isalpha() and unicodedata.is_normalized("NFC", text) else ""


class WordIds(dict):
    """Token ids (little-endian, 32 bits each) of stretches of text between white space.

    The tokenizer drops white space and merges nothing across it, so a text's
    ids are those of its stretches in turn. Stretches met lately are looked up:
    the newest ``most`` and, until these are full again, the ones before them.
    """

    def __init__(self, path: str, most: int = 200_000) -> None:
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.model, self.older = self.tokenizer.model, {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = self._ids(word.decode())
        self[word] = found
        return found

    def _ids(self, text: str) -> bytes:
        if lower := _plain_word(text):
            spelled = lower if lower.isascii() else "".join(map(_BYTES.__getitem__, lower.encode()))
            ids = [t.id for t in self.model.tokenize(spelled)]
        elif (ends := _PUNCTUATED.fullmatch(text)) and _plain_word(ends[1]):
            return self[ends[1].encode()] + self[ends[2].encode()]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


class Packer:
    """Fills one sequence after the other from a pool of waiting examples.

    The next example is the one whose needs (tokens, segments, loss-bearing
    tokens, each as a share of its limit) have the largest dot product with what
    the sequence has left, among those that fit. If none fits, the best one is
    cut and its rest waits on.
    """

    def __init__(self, limits: tuple[int, int, int]) -> None:
        self.limits = np.array(limits, dtype=np.int64)
        # id, ids, start of what waits, number of ids without loss at the beginning
        self.waiting: list[tuple[object, bytes, int, int]] = []
        self.needs = np.empty((0, 3), dtype=np.int64)

    def add(self, examples: list[tuple[object, bytes, int]]) -> None:
        new = [(key, ids, 0, quiet) for key, ids, quiet in examples]
        needs = [(len(ids) // 4, 1, max(0, len(ids) // 4 - quiet)) for _, ids, _, quiet in new]
        self.waiting += new
        self.needs = np.vstack([self.needs, np.array(needs, dtype=np.int64).reshape(-1, 3)])

    def tokens(self) -> int:
        return int(self.needs[:, 0].sum())

    def next_sequence(self) -> list[tuple[object, bytes, int, int, int]]:
        """Pieces ``id, ids, start, length, quiet`` of the next sequence, in order."""
        left, pieces, open_ = self.limits.copy(), [], np.ones(len(self.waiting), dtype=bool)
        shares = self.needs / self.limits
        while left[:2].all() and open_.any():
            value = np.where(open_, shares @ (left / self.limits), -1.0)
            fits = open_ & (self.needs <= left).all(axis=1)
            if fits.any():
                best = int(np.where(fits, value, -1.0).argmax())
                length = int(self.needs[best, 0])
            else:
                best = int(value.argmax())
                start, quiet = self.waiting[best][2:]
                length = int(min(left[0], max(0, quiet - start) + left[2]))
                if not length:  # only examples without a quiet beginning are left, and no loss may be added
                    open_[best] = False
                    continue
            key, ids, start, quiet = self.waiting[best]
            loss = max(0, start + length - max(start, quiet))
            pieces.append((key, ids, start, length, quiet))
            left -= (length, 1, loss)
            self.needs[best] -= (length, 0, loss)
            self.waiting[best] = (key, ids, start + length, quiet)
            open_[best] = False
        rest = self.needs[:, 0] > 0
        self.waiting = [w for w, r in zip(self.waiting, rest) if r]
        self.needs = self.needs[rest]
        return pieces


def _without_padding(pieces: list, full: int) -> Iterator[list]:
    """A sequence that isn't full, cut into sequences whose lengths are powers of two."""
    total = sum(p[3] for p in pieces)
    while total:
        room = full if total >= full else 1 << (total.bit_length() - 1)
        total -= room
        part = []
        while room:
            key, ids, start, length, quiet = pieces.pop(0)
            now = min(room, length)
            part.append((key, ids, start, now, quiet))
            if now < length:
                pieces.insert(0, (key, ids, start + now, length - now, quiet))
            room -= now
        yield part


def pack_examples(
    examples: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    tokenizer: str | None = None,
    max_tokens: int = 4096,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
    end_id: int = 2,
    pool_tokens: int = 1 << 19,
) -> DataFrame:
    """Pieces of all examples, each with its sequence and place.

    An example is the ids of its prompt, if there is one, of its text, and
    ``end_id``; loss is taken on all but the prompt's. A sequence holds at most
    ``max_tokens`` ids, ``max_segments`` pieces and ``max_loss_tokens`` ids with
    loss (default: ``max_tokens``). Sequences that can't be filled are cut into
    lengths that are powers of two, so none needs padding.

    Returns ``id_col``, ``start`` (ids of the example before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``loss_tokens``
    and ``ids`` (little-endian, 32 bits each). Null and empty texts are examples
    of ``end_id`` alone; repeated rows are packed each; an empty table gives no
    pieces. ``tokenizer`` is the path of a tokenizer file that drops white space
    (default: ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names).

    Each partition is packed where it is read: nothing is shuffled, and a lost
    task gives the same sequences again. About ``pool_tokens`` ids wait at once.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    kind = examples.schema[id_col].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()
    prompt = F.col(prompt_col) if prompt_col else F.lit("")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = _word_ids(path), Packer(limits)
        sequence = TaskContext.get().partitionId() << 33

        def filled(until: int, schema: pa.DataType) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            while packer.tokens() > until:
                pieces = packer.next_sequence()
                for part in _without_padding(pieces, max_tokens):
                    offset = 0
                    for key, ids, start, length, quiet in part:
                        loss = max(0, start + length - max(start, quiet))
                        cut = ids[4 * start : 4 * (start + length)]
                        rows.append((key, start, length, len(ids) // 4, sequence, offset, loss, cut))
                        offset += length
                    sequence += 1
                if len(rows) >= 4096:
                    yield _pieces(rows, schema)
                    rows = []
            if rows:
                yield _pieces(rows, schema)

        schema = None
        for batch in batches:
            schema = batch.schema.field(0).type
            new, size = [], 0
            for key, before, text in zip(*(c.to_pylist() for c in batch.columns)):
                quiet = words.encode(before)
                ids = quiet + words.encode(text) + end
                new.append((key, ids, len(quiet) // 4))
                size += len(ids) // 4
                if size >= pool_tokens:
                    packer.add(new)
                    new, size = [], 0
                    yield from filled(pool_tokens, schema)
            packer.add(new)
            yield from filled(pool_tokens, schema)
        yield from filled(0, schema)

    return (
        examples.select(F.col(id_col).alias("id"), prompt.alias("prompt"), F.col(text_col).alias("text"))
        .mapInArrow(pack, PIECES.format(kind))
        .withColumnRenamed("id", id_col)
    )


def _pieces(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, *[pa.int64()] * 6, pa.binary()]
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "loss_tokens", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
