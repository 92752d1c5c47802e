"""Mending the structure of conversations at the least cost.

A conversation for training is an optional system turn and then pairs of a user and an assistant
turn. Broken ones are mended by edits: keep a row (K, free), give it the role user or assistant
(R, 2), delete it (D, 3), or insert an empty user or assistant turn (I, 2). Blank rows and rows
that repeat an earlier one must go; a truncated row that stays costs 1 more. Of the cheapest ways,
the one whose letters, its audit, come first in ASCII order is taken.

The ways to mend a conversation are paths through a lattice: how many rows are done, and which
role came last. Two searches walk it, one from the start and one from the end, each with a heap of
its cheapest open places. Once their costs add up to more than the best path where they have met,
every equally cheap crossing is known, and the least audit among them wins. Long conversations are
searched in segments, for every role that may stand at their borders, so the work grows in
proportion to the number of rows. Rows matter only by role and fault, so repeated patterns are looked up.

Rows come sorted by turn (NULL first), then role and text. Each is sent twice: first without its
text, to decide, then with it, to apply the edits. So a conversation's texts are never held
together; a task keeps some hundred bytes for each row of the longest one.

NULL roles and texts are a single space, which is no valid role and blank. A conversation without
rows is not in the output. Rows without a conv_id are one conversation. Repeated rows are duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.tables import ship_package

SEGMENT = 48  # rows
DELETE, RELABEL, INSERT, TRUNCATED = 3, 2, 2, 1
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may follow a role; "" is the start
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
_EDIT = "conv_id long, step int, edit string, turn long, given_role string, fault string, role string, text string"


def _needed(last: str) -> str:
    """The role, user or assistant, that may follow ``last``."""
    return FOLLOWS[last][-1]


def _row_edits(row: str, last: str) -> Iterator[tuple[int, str, str]]:
    """(cost, letter, last role after it) of the edits of a row: its role's initial, then its fault or a dot."""
    role, fault = row
    yield DELETE, "D", last
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        yield RELABEL + extra, "R", _needed(last)
        if role in FOLLOWS[last]:
            yield extra, "K", role


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str, start: str = "", ends: tuple[str, ...] = ENDS, final: bool = True) -> tuple[int, str] | None:
    """(cost, audit) of the best way through ``rows``, two characters each, from one role to one of ``ends``.

    Only the final segment may insert turns after its last row, so that an insertion at a border
    has one place. None if there is no way.
    """
    count = len(rows) // 2
    # the labels of a place are its cost and the letters from the start to it, or from it to the end
    reached = ({(0, start): (0, "")}, {(count, end): (0, "") for end in ends})
    heaps = ([(0, 0, "", start)], [(0, -count, "", end) for end in ends])
    heaps[1].sort()
    best = min((0 for end in ends if (count, end) == (0, start)), default=float("inf"))

    def ahead(at: int, last: str):
        if at < count:
            for cost, letter, role in _row_edits(rows[2 * at:2 * at + 2], last):
                yield cost, letter, (at + 1, role)
        if at < count or final:
            yield INSERT, "I", (at, _needed(last))

    def back(at: int, last: str):
        for before in FOLLOWS:
            if at:
                for cost, letter, role in _row_edits(rows[2 * at - 2:2 * at], before):
                    if role == last:
                        yield cost, letter, (at - 1, before)
            if _needed(before) == last and (at < count or final):
                yield INSERT, "I", (at, before)

    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        # free edits lead from row to row, so of equally cheap places those passed first are final first
        cost, at, letters, last = heappop(heaps[side])
        at = abs(at)
        own, other = reached[side], reached[1 - side]
        if own[at, last] != (cost, letters):
            continue
        for more, letter, place in (back if side else ahead)(at, last):
            label = (cost + more, letter + letters if side else letters + letter)
            if place not in own or label < own[place]:
                own[place] = label
                heappush(heaps[side], (label[0], -place[0] if side else place[0], label[1], place[1]))
                if place in other:
                    best = min(best, label[0] + other[place][0])
    met = [(own[0] + reached[1][place][0], own[1] + reached[1][place][1]) for place, own in reached[0].items() if place in reached[1]]
    return min(met, default=None)


def repair_edits(rows: str, segment: int = SEGMENT) -> tuple[int, str]:
    """(cost, audit) of a whole conversation, two characters for each row."""
    size = 2 * segment
    parts = [rows[k:k + size] for k in range(0, len(rows), size)] or [""]
    # for each role at the border: the cost, the place of its letters among the others' and the way there
    borders: dict[str, tuple[int, int, tuple | None]] = {"": (0, 0, None)}
    for part in parts[:-1]:
        ways = {}
        for end in FOLLOWS:
            options = [(cost + found[0], rank, found[1], way) for last, (cost, rank, way) in borders.items()
                       if (found := cheapest_edits(part, last, (end,), False))]
            if options:
                ways[end] = min(options, key=lambda o: o[:3])
        order = {key: k for k, key in enumerate(sorted(o[1:3] for o in ways.values()))}
        borders = {end: (cost, order[rank, letters], (letters, way)) for end, (cost, rank, letters, way) in ways.items()}
    cost, _, letters, way = min(((cost + found[0], rank, found[1], way) for last, (cost, rank, way) in borders.items()
                                 if (found := cheapest_edits(parts[-1], last))), key=lambda o: o[:3])
    audit = [letters]
    while way:
        letters, way = way
        audit.append(letters)
    return cost, "".join(reversed(audit))


class _Conversation:
    """Decides on rows without texts, then turns rows with texts into edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.seen, self.rows, self.audit = conv_id, set(), [], None

    def note(self, role: str, name: bytes, fault: str | None) -> None:
        if fault != "blank" and name in self.seen:
            fault = "duplicate"
        self.seen.add(name)
        self.rows.append((role[:1] or "-") + FAULTS.get(fault, "."))

    def apply(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        if self.audit is None:
            self.seen, self.audit = set(), repair_edits("".join(self.rows))[1]
            self.at = self.step = 0
            self.last = ""
        initial, fault = self.rows[self.at]
        fault = next((name for name, mark in FAULTS.items() if mark == fault), None)
        yield from self._insertions()
        edit = self.audit[self.step]
        if edit != "D":
            self.last = initial if edit == "K" else _needed(self.last)
        new = None if edit == "D" else role if edit == "K" else ROLES[self.last]
        yield self.conv_id, self.step, edit, turn, role, fault, new, None if edit == "D" else text
        self.at, self.step = self.at + 1, self.step + 1
        if self.at == len(self.rows):
            yield from self._insertions()

    def _insertions(self) -> Iterator[tuple]:
        while self.step < len(self.audit) and self.audit[self.step] == "I":
            self.last = _needed(self.last)
            yield self.conv_id, self.step, "I", None, None, None, ROLES[self.last], ""
            self.step += 1


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that mend each conversation (conv_id, turn, role, text), in order and sorted within partitions.

    The rows with a role and text are the mended conversation. ``given_role`` and ``fault`` (blank,
    duplicate or truncated) describe the row that was there, and are NULL for inserted turns.
    """
    ship_package(rows.sparkSession)
    text = F.coalesce("text", F.lit(" "))
    given = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    given = (given.withColumn("head", F.substring("text", 1, 32))
             .withColumn("name", F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))))
             .withColumn("fault", F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
                         .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")))
    # both copies of a row come from one pass; the first has no text
    twice = given.withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("text", F.expr("if(pass = 1, text, null)"))
    order = ["conv_id", "pass", "turn", "role", "head", "name"]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            out = []
            for conv_id, second, turn, role, name, fault, words in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    current = _Conversation(conv_id)
                if second:
                    out += current.apply(turn, role, words)
                else:
                    current.note(role, name, fault)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _TYPES)] if out else [pa.array([], t) for t in _TYPES], _NAMES)
    return (twice.repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "pass", "turn", "role", "name", "fault", "text").mapInArrow(edit, _EDIT))


_NAMES = [c.split()[0] for c in _EDIT.split(", ")]
_TYPES = [pa.int64(), pa.int32(), pa.string(), pa.int64(), *[pa.string()] * 4]


class _Report:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.sha, self.audit = conv_id, hashlib.sha256(), []
        self.faults, self.illegal, self.cost, self.written = dict.fromkeys(FAULTS, 0), 0, 0, 0
        self.first = self.turn = self.role = None
        self.turns = 0

    def add(self, edit: str, turn: int | None, given: str | None, fault: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if role is not None:
            self.sha.update(f"{chr(10) if self.written else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.written += 1
        if given is None:
            return
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + given[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = given
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.sha.hexdigest())


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation, from the edits as repair_conversations returns them: faults found, cost, audit and a hash of the result.

    gaps counts missing turn numbers, illegal neighbouring rows whose roles may not follow each other.
    The hash is that of ``role:text`` of the mended turns, joined by line breaks.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        types = [pa.int64()] * 7 + [pa.string()] * 2
        names = [c.split()[0] for c in _REPORT.split(", ")]
        for batch in batches:
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Report(conv_id)
                current.add(*row)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(current.row(), types)], names)
    return edits.select("conv_id", "edit", "turn", "given_role", "fault", "role", "text").mapInArrow(report, _REPORT)
