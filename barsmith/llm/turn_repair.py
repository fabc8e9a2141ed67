r"""Repairs the turn structure of conversations at the least cost.

A repaired conversation is empty or alternates user and assistant turns, ends
with an assistant, and may open with a system turn.  Turns can be kept,
deleted, given another role, or inserted without text.

Each turn becomes one letter for its role and first fault, so everything that
has to be decided about a conversation follows from a short string.  Re-Pair
replaces frequent pairs of neighbouring symbols by rules.  Each rule has one
transfer matrix: for every pair of states before and after it, the least cost
and the edits as a rope.  Matrices multiply in the (min, +) sense, so a rule
is worked out once for all conversations that contain it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import cut_lineage

SPACE = r" \x09-\x0D"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Letters of turns by role (system, user, assistant, other): sound, truncated, blank and duplicate ones.
SOUND, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "0123", "4567"
#: Turns collected together; a conversation has one group for every BLOCK turn numbers.
BLOCK = 4096
#: A pair becomes a rule if it is met so often, which pays for its matrix.  This changes no result.
LEAST_USES, MOST_RULES = 8, 1000
#: What the last turn so far is.  A conversation may end in NOTHING or ASSISTANT.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOUND = {**dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()), "audit": pa.string()}
TURNS = {"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}

_PRIME = (1 << 61) - 1


class Rope:
    """A string kept as the two strings it is joined from; its hash lets comparisons skip equal parts."""
    __slots__ = ("size", "code", "scale", "text", "parts")

    def __init__(self, text: str = "", parts: tuple[Rope, Rope] | None = None):
        self.text, self.parts = text, parts
        if parts:
            a, b = parts
            self.size, self.code, self.scale = a.size + b.size, (a.code * b.scale + b.code) % _PRIME, a.scale * b.scale % _PRIME
        else:
            self.size, self.code, self.scale = len(text), int.from_bytes(text.encode(), "big") % _PRIME, pow(256, len(text), _PRIME)

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        if self.size + other.size <= 64:
            return Rope(self.text + other.text)
        return Rope(parts=(self, other))

    def __str__(self) -> str:
        out, todo = [], [self]
        while todo:
            rope = todo.pop()
            if rope.parts:
                todo += reversed(rope.parts)
            else:
                out.append(rope.text)
        return "".join(out)

    def __lt__(self, other: Rope) -> bool:
        left, right = [self], [other]
        while left and right:
            a, b = left.pop(), right.pop()
            if (a.size, a.code) == (b.size, b.code):
                continue
            if a.parts and (a.size >= b.size or not b.parts):
                left += reversed(a.parts)
                right.append(b)
            elif b.parts:
                right += reversed(b.parts)
                left.append(a)
            else:
                n = min(a.size, b.size)
                if a.text[:n] != b.text[:n]:
                    return a.text < b.text
                left += [Rope(a.text[n:])] * (a.size > n)
                right += [Rope(b.text[n:])] * (b.size > n)
        return bool(right)


#: By state, the least cost and the edits that lead there.
Row = dict[int, tuple[int, Rope]]


def advance(row: Row, matrix: list[Row]) -> Row:
    """``row`` times ``matrix``: the cheapest way to each state; equal costs go to the edits first in the alphabet."""
    best: Row = {}
    for middle, (cost, edits) in row.items():
        for state, (more, further) in matrix[middle].items():
            found, total = best.get(state), cost + more
            if found is None or total < found[0] or total == found[0] and edits + further < found[1]:
                best[state] = total, edits + further
    return best


def _moves(user: int | None, assistant: int | None, edit: str) -> list[Row]:
    """The matrix of writing one user or assistant turn at these costs."""
    rows: list[Row] = [{}, {}, {}, {}]
    for state in (NOTHING, SYSTEM, ASSISTANT):
        if user is not None:
            rows[state][USER] = user, Rope(edit)
    if assistant is not None:
        rows[USER][ASSISTANT] = assistant, Rope(edit)
    return rows


def _either(*matrices: list[Row]) -> list[Row]:
    """The cheaper entry of several matrices; equal costs do not occur between them."""
    return [{state: min((m[i][state] for m in matrices if state in m[i]), key=lambda entry: entry[0]) for state in set().union(*(m[i] for m in matrices))}
            for i in range(4)]


_STAY: list[Row] = [{i: (0, Rope())} for i in range(4)]
_ONE = _moves(INSERT_COST, INSERT_COST, INSERT)
#: No, one or two inserted turns; more would only repeat a state.
INSERTS = _either(_STAY, _ONE, [advance(row, _ONE) for row in _ONE])


def turn_matrix(letter: str) -> list[Row]:
    """What can be done with one turn, and the turns inserted after it."""
    ways = [[{i: (DELETE_COST, Rope(DELETE))} for i in range(4)]]
    if letter in SOUND + TRUNCATED:
        extra = TRUNCATED_COST * (letter in TRUNCATED)
        ways.append(_moves(extra + REROLE_COST, extra + REROLE_COST, REROLE))
        role = letter.lower()
        if role == "s":
            ways.append([{SYSTEM: (extra, Rope(KEEP))}, {}, {}, {}])
        ways.append(_moves(extra if role == "u" else None, extra if role == "a" else None, KEEP))
    return [advance(row, INSERTS) for row in _either(*ways)]


def replace_pairs(strings: list[str]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Re-Pair over all ``strings`` at once: their symbols, and the pair that each new symbol (from 128 on) stands for."""
    data = np.frombuffer("".join(s + "\n" for s in strings).encode(), np.uint8).astype(np.int64)
    rules: list[tuple[int, int]] = []
    while len(rules) < MOST_RULES:
        width = 128 + len(rules)
        inside = (data[:-1] != 10) & (data[1:] != 10)
        counts = np.bincount((data[:-1] * width + data[1:])[inside], minlength=1)
        pair = int(counts.argmax())
        if counts[pair] < LEAST_USES:
            break
        a, b = divmod(pair, width)
        at = np.flatnonzero((data[:-1] == a) & (data[1:] == b))
        if a == b:                                         # of overlapping pairs every second one counts
            run = np.flatnonzero(np.diff(at, prepend=-9) > 1)
            at = at[(at - np.repeat(at[run], np.diff(np.append(run, len(at))))) % 2 == 0]
        data[at] = width
        data = np.delete(data, at + 1)
        rules.append((a, b))
    ends = np.flatnonzero(data == 10)
    return np.split(data[data != 10], (ends - np.arange(len(ends)))[:-1]) if strings else [], rules


def cheapest_edits(strings: list[str]) -> list[tuple[int, str]]:
    """The least cost and its edits for each of some conversations, given as letters."""
    matrices = {ord(letter): turn_matrix(letter) for letter in SOUND + TRUNCATED + BLANK + DUPLICATE}
    symbols, rules = replace_pairs(strings)
    for number, (a, b) in enumerate(rules, 128):
        matrices[number] = [advance(row, matrices[b]) for row in matrices[a]]
    out = []
    for string in symbols:
        row = INSERTS[NOTHING]
        for symbol in string.tolist():
            row = advance(row, matrices[symbol])
        best = min(row[state] for state in (NOTHING, ASSISTANT) if state in row)
        out.append((best[0], str(best[1])))
    return out


def summarise(string: str, cost: int, audit: str) -> tuple:
    """Fault counts, neighbouring roles that may not follow each other, cost and edits of one conversation."""
    roles = string.translate(str.maketrans(TRUNCATED + BLANK + DUPLICATE, SOUND * 3))
    blank, duplicate, truncated = (sum(map(string.count, letters)) for letters in (BLANK, DUPLICATE, TRUNCATED))
    return blank, duplicate, truncated, max(0, len(roles) - 1 - len(re.findall("(?=su|ua|au)", roles))), cost, audit


def turn_strings(turns: DataFrame) -> DataFrame:
    """``conv_id, letters, gaps``: each conversation as one letter a turn, and the turn numbers missing inside its range."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", "role", F.md5("text").alias("digest"), (~text.rlike(f"[^{SPACE}]")).alias("blank"),
                        text.rlike(rf"[.!?][{SPACE}]*\z").alias("sound"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = rows.withColumn("again", F.row_number().over(same) > 1)
    kind = F.when(F.col("blank"), BLANK).when(F.col("again"), DUPLICATE).when(F.col("sound"), SOUND).otherwise(TRUNCATED)
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0)).cast("int")
    letter = F.substring(kind, F.when(role == 0, 4).otherwise(role), F.lit(1)).alias("letter")
    known = F.filter(F.transform("rows", lambda x: x.turn), lambda t: t.isNotNull())
    blocks = (rows.groupBy("conv_id", F.floor(F.col("turn") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "again", letter))).alias("rows"))
              .select("conv_id", "block", F.array_join(F.transform("rows", lambda x: x.letter), "").alias("letters"),
                      F.size(F.array_distinct(known)).alias("n"), F.array_min(known).alias("first"), F.array_max(known).alias("last")))
    in_order = F.sort_array(F.collect_list(F.struct("block", "letters")))
    return (blocks.groupBy("conv_id").agg(F.array_join(F.transform(in_order, lambda x: x.letters), "").alias("letters"),
                                          F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("n"), F.lit(0)).cast("long").alias("gaps")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits that repair it.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault,
    ``illegal`` counts neighbouring roles that may not follow each other, and
    ``gaps`` missing turn numbers.  ``audit`` has a letter for each edit in order.

    Turns are taken by number, nulls first, then by role and text hash.  A null
    text is blank, a null role is none of the three, repeated rows are
    duplicates, and rows without conv_id form one conversation.  Other columns are ignored.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = batch.column("letters").to_pylist()
            distinct = list(dict.fromkeys(strings))
            found = {s: summarise(s, *edits) for s, edits in zip(distinct, cheapest_edits(distinct))}
            columns = list(zip(*map(found.get, strings))) or [[]] * len(FOUND)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *(pa.array(c, t) for c, t in zip(columns, FOUND.values()))],
                                             ["conv_id", "gaps", *FOUND])
    return turn_strings(turns.withColumn("conv_id", F.col("conv_id").cast("long"))).mapInArrow(
        plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply ``plans``, made by :func:`plan_repairs` for the same ``turns``: the repaired turns as ``conv_id, place, role, text, edit``.

    ``place`` counts from 0.  A conversation streams through one task in order,
    preceded by its edits, so only those are held in memory.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, place, user = None, "", 0, 0, False
        for batch in chain(batches, [None]):
            out = []

            def write(role: str, text: str, edit: str) -> None:
                nonlocal place, user
                out.append((conv_id, place, role, text, edit))
                place, user = place + 1, role.startswith("u")

            def insert() -> None:
                nonlocal at
                while edits[at:at + 1] == INSERT:
                    at += 1
                    write("assistant" if user else "user", "", INSERT)
            for row in zip(*(c.to_pylist() for c in batch.columns)) if batch else ():
                if row[1] is not None:
                    insert()                               # at the end of the conversation before
                    conv_id, edits, at, place, user = *row[:2], 0, 0, False
                    continue
                insert()
                edit, at = edits[at], at + 1
                if edit != DELETE:
                    write(row[2] if edit == KEEP else "assistant" if user else "user", row[3], edit)
            if not batch:
                insert()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, TURNS.values())], list(TURNS))

    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "digest"]
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(None).cast("string").alias("audit"), "turn", "role", "text", F.md5("text").alias("digest"))
    return (rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "audit", "role", "text").mapInArrow(apply, "conv_id long, place long, role string, text string, edit string"))


def repair_report(turns: DataFrame) -> DataFrame:
    """The plans of all conversations with ``repaired_sha256``, the hash of their repaired turns as ``role:text`` lines."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, total = None, None
        for batch in chain(batches, [None]):
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)) if batch else ():
                if row[1] == 0:
                    done += [(conv_id, total.hexdigest())] if total else []
                    conv_id, total = row[0], sha256()
                total.update(("\n" * (row[1] > 0) + f"{row[2]}:{row[3]}").encode())
            if not batch and total:
                done.append((conv_id, total.hexdigest()))
            ids, hashes = zip(*done) if done else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["_id", "hash"])

    plans = cut_lineage(plan_repairs(turns))               # read twice
    hashes = repair_turns(turns, plans).select("conv_id", "place", "role", "text").mapInArrow(digest, "_id long, hash string")
    return (plans.join(hashes, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select(*plans.columns, F.coalesce("hash", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
