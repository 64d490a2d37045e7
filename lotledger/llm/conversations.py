"""Repair of the turn structure of conversations by aligning them with a grammar.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Blank and repeated turns must go; others may be
kept, given the other role or deleted, and missing turns inserted empty. The
cheapest edits are found by Wagner-Fischer alignment with the grammar's string
of each feasible length. All these strings end alike, so one table read from
the end holds every length. A table's band is bounded by the cost of edits that
are known to do (Ukkonen). Where several alignments cost the same, their edits
are compared letter by letter and the least in ASCII order wins.

Long conversations are aligned in blocks of turns, once for each state of the
grammar at a block's ends, and the blocks are then chained, which gives the
same edits. So time grows in proportion to the turns. The texts of one
conversation are held back until its edits are known, on disk beyond a bound.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
#: Turns aligned in one table.
BLOCK_TURNS = 48
#: Characters of one conversation held in memory.
HELD_CHARS = 32 << 20

#: What has been put out so far: nothing, a system turn alone, an open user turn, whole pairs.
EMPTY, SYSTEM, USER, PAIRS = range(4)
_ROLES = {"u": "user", "a": "assistant"}
_FAR = 1 << 40


def _table(turns: str, last: str) -> list[dict[int, int]]:
    """table[i][r]: least cost of turning turns i.. into the r alternating roles that end with ``last``.

    Plain edits that do, turn by turn and with two inserts at most, bound the
    cost from each turn on. Cells beyond that bound, and lengths that cannot
    be reached within it, are left out.
    """
    other = "u" if last == "a" else "a"
    table: list[dict[int, int]] = [{} for _ in range(len(turns) + 1)]
    known, placed = 2 * INSERT, 0
    for i in range(len(turns), -1, -1):
        below, row, left = table[i + 1] if i < len(turns) else {}, table[i], len(turns) - i
        if i < len(turns):
            removed = turns[i] == "-" or turns[i].isupper()
            known += DELETE if removed else _taken(turns[i], other if placed % 2 else last)
            placed += not removed
        for r in range(max(0, left - known // DELETE), left + known // INSERT + 1):
            role = last if r % 2 else other
            best = row.get(r - 1, _FAR) + INSERT if r else _FAR
            if i < len(turns):
                best = min(best, below.get(r, _FAR) + DELETE)
                if r:
                    best = min(best, below.get(r - 1, _FAR) + _taken(turns[i], role))
            elif not r:
                best = 0
            if best <= known:
                row[r] = best
    return table


def _taken(turn: str, role: str) -> int:
    """Cost of leaving a turn in for ``role``. Turns are role initials, in capitals if cut off; '-' must go."""
    if turn == "-":
        return _FAR
    return (REROLE if turn.lower() != role else 0) + (CUT_OFF if turn.isupper() else 0)


@functools.lru_cache(1 << 16)
def block_edits(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """Least cost and edits of a block that takes the output from one state to another; None if nothing does.

    Edits are K (keep), R (other role), D (delete) and I (insert).
    """
    if start == EMPTY and end in (EMPTY, SYSTEM) or start == end == SYSTEM:
        return _without_pairs(turns, start, end)
    if end < USER:
        return None
    last = "u" if end == USER else "a"
    table = _table(turns, last)
    # Lengths whose first role fits the start; only an unchanged state may need no turn at all.
    parity = (end == USER) == (start != USER)
    lengths = [r for r in range(2 * len(turns) + 4) if r % 2 == parity and (r or start == end)]
    system = [i for i, turn in enumerate(turns) if turn in "sS"] if start == EMPTY else []

    def system_cost(i, r):
        """Least cost from turn i on if a system turn is still to come before r others."""
        return min((DELETE * (j - i) + _taken(turns[j], "s") + table[j + 1].get(r, _FAR) for j in system if j >= i),
                   default=_FAR)
    # An alignment in progress: roles still to put out, and whether a system turn comes first.
    live = {(r, False): table[0].get(r, _FAR) for r in lengths}
    if system:
        live |= {(r, True): system_cost(0, r) for r in lengths if r}
    cost = min(live.values(), default=_FAR)
    if cost >= _FAR:
        return None
    live, left, edits, i = {k for k, v in live.items() if v == cost}, cost, [], 0

    def rest(i, r, first):
        return system_cost(i, r) if first else table[i].get(r, _FAR) if i <= len(turns) else _FAR
    while i < len(turns) or any(r or first for r, first in live):
        for edit in "DIKR":
            after, spent = set(), None
            for r, first in live:
                role = "s" if first else (last if r % 2 else ("u" if last == "a" else "a"))
                if edit == "D" and i < len(turns):
                    step, then = DELETE, (i + 1, r, first)
                elif edit == "I" and r and not first:
                    step, then = INSERT, (i, r - 1, False)
                elif edit in "KR" and i < len(turns) and (r or first) and (turns[i].lower() == role) == (edit == "K") \
                        and not (first and edit == "R"):
                    step, then = _taken(turns[i], role), (i + 1, r if first else r - 1, False)
                else:
                    continue
                if step + rest(*then) == left:
                    after.add(then[1:])
                    spent = step
            if after:
                break
        edits.append(edit)
        live, left, i = after, left - spent, i + (edit != "I")
    return cost, "".join(edits)


def _without_pairs(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """Edits that delete all turns, or all but one system turn."""
    whole = (DELETE * len(turns), "D" * len(turns))
    if start == end:
        return whole
    kept = [(whole[0] - DELETE + _taken(turn, "s"), whole[1][:i] + "K" + whole[1][i + 1:])
            for i, turn in enumerate(turns) if turn in "sS"]
    return min(kept, default=None)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and edits of a whole conversation, given as its turns' letters."""
    best = {EMPTY: (0, ""), PAIRS: (0, "")}
    for first in range((len(turns) - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS) if turns else ():
        block, before = turns[first:first + BLOCK_TURNS], {}
        for start in range(4) if first else (EMPTY,):
            found = [(own[0] + cost, own[1] + edits) for end, (cost, edits) in best.items()
                     if (own := block_edits(block, start, end)) is not None]
            if found:
                before[start] = min(found)
        best = before
    return best[EMPTY]


def repaired_roles(roles: list[str], edits: str) -> list[tuple[int, str]]:
    """(number of the turn, -1 if inserted, and role) of everything that the edits put out."""
    out, i = [], 0
    length = sum(edit != "D" for edit in edits)
    for edit in edits:
        if edit != "D":
            role = _ROLES["ua"[(len(out) - length) % 2]]
            out.append((-1 if edit == "I" else i, roles[i] if edit == "K" else role))
        i += edit != "I"
    return out


REPORT = T.StructType([
    *[T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
TURNS = T.StructType([T.StructField("place", T.LongType()), T.StructField("edit", T.StringType()),
                      T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
_LEGAL = {"su", "ua", "au"}


class _Conversation:
    """The turns of one conversation as they arrive in order."""

    def __init__(self, conv_id):
        self.conv_id, self.faults, self.letters, self.roles = conv_id, dict.fromkeys("bdt", 0), [], []
        self.low = self.high = self.before = None
        self.turns = self.illegal = self.chars = 0
        self.texts, self.spilled = [], None

    def add(self, turn, role, text, fault):
        if turn is not None:
            self.low = turn if self.low is None else self.low
            self.turns += turn != self.high
            self.high = turn
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in _LEGAL
        self.before = initial
        if fault:
            self.faults[fault] += 1
        letter = initial if initial in ("s", "u", "a") else "x"
        self.letters.append("-" if fault in ("b", "d") else letter.upper() if fault else letter)
        self.roles.append(role)
        self.texts.append(text if self.letters[-1] != "-" else "")
        self.chars += len(self.texts[-1])
        if self.chars > HELD_CHARS:
            self.spilled = self.spilled or tempfile.TemporaryFile()
            pickle.dump(self.texts, self.spilled)
            self.texts, self.chars = [], 0

    def _all_texts(self):
        if self.spilled:
            end = self.spilled.tell()
            self.spilled.seek(0)
            while self.spilled.tell() < end:
                yield from pickle.load(self.spilled)
        yield from self.texts

    def repaired(self):
        """Yields (edit, role, text) of the repaired conversation's turns; afterwards ``report`` is complete."""
        cost, audit = cheapest_edits("".join(self.letters))
        digest, texts, at = hashlib.sha256(), self._all_texts(), -1
        edits = (edit for edit in audit if edit != "D")
        for place, (number, role) in enumerate(repaired_roles(self.roles, audit)):
            text = ""
            while number > at:
                text, at = next(texts), at + 1
            digest.update((("\n" if place else "") + f"{role}:{text}").encode())
            yield next(edits), role, text
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        self.report = (gaps, *self.faults.values(), self.illegal, cost, audit, digest.hexdigest())


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns sorted by conversation and turn, with the first fault of each; one shuffle."""
    black = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(black == "", "b").when(F.row_number().over(seen) > 1, "d")
             .when(~F.right(black, F.lit(1)).isin(".", "!", "?"), "t"))
    return (turns.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault").eqNullSafe("d")))


def _repair(turns: DataFrame, collect, schema: T.StructType) -> DataFrame:
    """Run ``collect`` on each conversation; it yields rows of ``schema`` without the id."""
    own_id = turns.schema["conv_id"]
    schema = T.StructType([own_id, *schema.fields])
    names = schema.names

    def run(batches):
        current, rows, held = None, [], 0

        def flush():
            nonlocal rows, held
            columns = list(zip(*rows)) if rows else [[] for _ in names]
            rows, held = [], 0
            return pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names)
        kinds = None
        for batch in batches:
            if kinds is None:
                plain = {T.LongType: pa.int64(), T.StringType: pa.string()}
                kinds = [batch.schema.field("conv_id").type, *[plain[type(f.dataType)] for f in schema.fields[1:]]]
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    for row in collect(current) if current else ():
                        rows.append((current.conv_id, *row))
                        held += len(row[-1])
                        if held > HELD_CHARS or len(rows) >= 4096:
                            yield flush()
                    current = _Conversation(conv_id)
                current.add(*turn)
        if current:
            for row in collect(current):
                rows.append((current.conv_id, *row))
                held += len(row[-1])
                if held > HELD_CHARS:
                    yield flush()
            yield flush()
    return _in_order(turns).mapInArrow(run, schema)


def _report(conversation: _Conversation):
    for _ in conversation.repaired():
        pass
    yield conversation.report


def _turns(conversation: _Conversation):
    for place, row in enumerate(conversation.repaired()):
        yield (place, *row)


def conversation_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, those without one first, ties by role and text.
    A null role or text reads as one space. The first fault of a turn counts:
    blank, duplicate (same role and text as an earlier one) or truncated (no
    stop at its end). ``gaps`` are missing turn numbers, ``illegal`` neighbours
    whose roles may not follow each other. ``cost`` and ``audit`` are those of
    the repair, ``repaired_sha256`` is the digest of its role:text lines. Other
    columns are not looked at; rows with a null conv_id form one conversation.
    """
    return _repair(turns, _report, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the repaired conversations, turn by turn.

    Read as in ``conversation_report``. Conversations that lose all turns have no rows.
    """
    return _repair(turns, _turns, TURNS)
