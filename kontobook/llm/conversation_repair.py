"""Repair the structure of conversations with as few edits as possible.

A sound conversation is empty, or is an optional system turn followed by pairs of
a user's and an assistant's turn. Edits, named by their initials:

- ``K`` keeps a turn,
- ``R`` gives it the role user or assistant,
- ``D`` deletes it; blank and repeated turns have to go,
- ``I`` inserts an empty turn of a user or an assistant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What has been said last: nothing, or a turn of the system, a user or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What follows if a user's or assistant's turn is added where the grammar asks for it.
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}
_SOUND_PAIRS = {"su", "ua", "au"}
#: Signature of a turn that has to go. Others have their role's initial, in upper case if they are cut off.
GONE = "-"
_SPACE = "\x20\t\n\x0b\x0c\r"
_PLAN = "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"

#: For each state, the cost of the turns that are left and the first edit.
Node = list[tuple[float, str]]


def _with_inserts(node: Node) -> Node:
    """Two inserted turns lead from any state to any that can be reached at all."""
    for _ in range(2):
        node = [min(best, (node[_NEXT[state]][0] + INSERT, "I")) for state, best in enumerate(node)]
    return node


END: Node = _with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


def node_before(turn: str, later: Node) -> Node:
    """The automaton's node for a turn and the node of the turns after it.

    Different edits have different initials, so of equally cheap ones the least
    initial leads to the least audit.
    """
    node = []
    for state in range(4):
        edits = [(later[state][0] + DELETE, "D")]
        if turn != GONE:
            extra = TRUNCATED if turn.isupper() else 0
            edits.append((later[_NEXT[state]][0] + RELABEL + extra, "R"))
            if (turn.lower(), state) in _KEPT:
                edits.append((later[_KEPT[turn.lower(), state]][0] + extra, "K"))
        node.append(min(edits))
    return _with_inserts(node)


def solve(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Each reversed signature with its cost and audit.

    The signatures come in order, so those that end alike follow each other and
    share the nodes of their common end: each node is worked out once, and only
    those of one conversation are held.
    """
    nodes, before = [END], ""
    for backwards in signatures:
        del nodes[len(commonprefix([before, backwards])) + 1 :]
        for turn in backwards[len(nodes) - 1 :]:
            nodes.append(node_before(turn, nodes[-1]))
        before = backwards
        yield backwards, int(nodes[-1][START][0]), "".join(edit for edit, _ in walk(backwards[::-1], nodes[::-1]))


def walk(signature: str, nodes: list[Node]) -> Iterator[tuple[str, int]]:
    """The edits of a conversation and what has been said last after each."""
    at, state = 0, START
    while edit := nodes[at][state][1]:
        state = after_edit(edit, signature[at : at + 1], state)
        at += edit != "I"
        yield edit, state


def after_edit(edit: str, turn: str, state: int) -> int:
    return state if edit == "D" else _KEPT[turn.lower(), state] if edit == "K" else _NEXT[state]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, characters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches of rows, none with much more than ``characters`` of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size >= characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _describe(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Faults and signature of each conversation; its turns follow each other in order."""
    for conversation, rows in groupby(turns, itemgetter(0)):
        seen, signature = set(), []
        numbers = least = most = last_number = None
        last, illegal = None, 0
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, number, digest, initial, end in rows:
            if number is not None and number != last_number:
                numbers, least, most = (numbers or 0) + 1, number if least is None else least, number
                last_number = number
            fault = "blank" if not end else "duplicate" if digest in seen else "truncated" if end not in ".!?" else None
            seen.add(digest)
            if fault:
                faults[fault] += 1
            illegal += last is not None and last + initial not in _SOUND_PAIRS
            last = initial
            known = initial if initial in ("s", "u", "a") else "o"
            signature.append(GONE if fault in ("blank", "duplicate") else known.upper() if fault else known)
        gaps = most - least + 1 - numbers if numbers else 0
        yield conversation, gaps, *faults.values(), illegal, "".join(signature)


def _prepared(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    return turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")).alias("digest"),
    )


def _last_sign(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))


def plan_repairs(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest repair of each conversation, and what is wrong with it.

    Returns, besides ``conv_id``: ``gaps`` (turn numbers missing between the
    first and the last), the number of ``blank``, ``duplicate`` (role and text
    seen before) and ``truncated`` turns (not ended by a full stop, exclamation or
    question mark), each turn counted by the first of these that it is;
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit``, the initials of the edits in order; of equally cheap repairs the
    one whose audit is least.

    Turns are taken by number, null ones first; equal numbers in a fixed order.
    Null roles and texts count as one space. Rows without a conversation's id
    are left out; an empty table gives no rows.

    A conversation's signature has one letter for each turn. All different
    signatures of the table, sorted from their ends, form an automaton that
    shares their ends: what the rest of a conversation costs is worked out once
    for each node and state of the grammar, for all conversations together.
    Turns of a conversation pass through one task, without their texts.
    """
    rows = _prepared(turns, conv_col, turn_col, role_col, text_col)
    kind = rows.schema["conv_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]
            types = [first.schema.field(0).type, *[pa.int64()] * 5, pa.string()]
            yield from _batches(_describe(_rows(_again(first, batches))), pa.schema(list(zip(names, types))))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("backwards", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
        yield from _batches(solve(row[0] for row in _rows(batches)), schema)

    found = (
        rows.select("conv_id", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), _last_sign(F.col("text")).alias("end"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
        .mapInArrow(describe, _PLAN.format(kind))
        .withColumn("backwards", F.reverse("signature"))
    )
    solved = (
        found.select("backwards")
        .distinct()
        .repartitionByRange("backwards")
        .sortWithinPartitions("backwards")
        .mapInArrow(repair, "backwards string, cost long, audit string")
    )
    return found.join(solved, "backwards").drop("backwards")


def _again(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _apply(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The turns of repaired conversations; a row with signature and audit stands before each one's turns."""
    for conversation, own in groupby(rows, itemgetter(0)):
        _, signature, audit, _, _ = next(own)
        state, place, at = START, 0, 0
        for edit in audit:
            _, _, _, role, text = next(own) if edit != "I" else (None, None, None, None, "")
            state = after_edit(edit, signature[at : at + 1], state)
            at += edit != "I"
            if edit != "D":
                place += 1
                given = role if edit == "K" else "user" if state == USER else "assistant"
                yield conversation, place, given, text, edit


def repaired_turns(
    turns: DataFrame,
    plans: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The turns that ``plans`` (from plan_repairs of the same turns) leaves: conv_id, place, role, text, edit.

    ``place`` counts from 1. Conversations stand together and in order, each in
    one task; their texts stream by.
    """
    rows = _prepared(turns, conv_col, turn_col, role_col, text_col)
    kind = rows.schema["conv_id"].dataType.simpleString()
    none = F.lit(None).cast("string")
    heads = plans.select("conv_id", "signature", "audit", none.alias("role"), none.alias("text"), F.lit(0).alias("body"),
                         F.lit(None).cast("long").alias("turn"), none.alias("digest"))
    bodies = rows.select("conv_id", none.alias("signature"), none.alias("audit"), "role", "text", F.lit(1).alias("body"),
                         "turn", "digest")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            names = ["conv_id", "place", "role", "text", "edit"]
            types = [first.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            shown = (b.select(["conv_id", "signature", "audit", "role", "text"]) for b in _again(first, batches))
            yield from _batches(_apply(_rows(shown)), pa.schema(list(zip(names, types))))

    return (
        heads.union(bodies)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "body", F.asc_nulls_first("turn"), "digest")
        .mapInArrow(apply, f"conv_id {kind}, place long, role string, text string, edit string")
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines: conv_id, sha256.

    Takes repaired_turns as they come. Conversations without turns give no row.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for _, place, role, text in own:
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.field(0).type), ("sha256", pa.string())])
            yield from _batches(digests(_rows(_again(first, batches))), schema)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"conv_id {kind}, sha256 string")
