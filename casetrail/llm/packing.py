"""Packing documents into training sequences by vector best fit.

A piece of a document takes tokens, one document place and attention cost (its length squared)
from a sequence. Pieces are placed in order of falling length, each into the open sequence that
fits under all three capacities and leaves the smallest weighted residual norm, or that has the
largest weighted dot product of need and residual.

Every task packs the documents it reads, up to ``bundle`` tokens at a time, so token ids are never
shuffled and memory is bounded. All pieces of one length have the same needs, so a bundle's plan
is made from the number of pieces of each length. The ``CARRY`` emptiest sequences of a bundle are
opened again with the next one. Those of a task's last bundle are packed once more with those of
the other tasks, so that what tasks leave unfilled adds up to little.

NULL text is empty and has only the end token. A document longer than a sequence is cut into
full pieces, its first piece being the shorter one. Repeated rows are packed as often as they
occur.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.encoding import encoder
from casetrail.llm.tables import id_and_text, store

BUNDLE = 1 << 22  # tokens packed together
CARRY = 32  # sequences
_PIECE = "doc_id long, piece int, start long, length long, offset long"
_SEQUENCE = f"sequence_id long, ids array<int>, pieces array<struct<{_PIECE.replace(', ', ',').replace(' ', ':')}>>, open boolean"
_TYPES = dict(zip(("doc_id", "piece", "start", "length", "offset"), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())))
Piece = tuple[int | None, int, int, np.ndarray]  # document, number, tokens before it, ids


def plan(counts: dict[int, int], capacity: tuple[int, int, int], weights: tuple[float, float, float] = (1.0, 0.01, 0.1),
         by: str = "norm") -> np.ndarray:
    """Rows (length, first piece number, first sequence, pieces, offset) that place ``counts[length]`` pieces.

    ``capacity``: tokens, documents and attention cost of a sequence. Piece number i of a row goes to
    sequence number i of it. ``by``: "norm" or "dot".
    """
    full = np.array(capacity, float)
    weight = np.array(weights) / full
    # open sequences: alike ones as ranges [first, first + count) with the same residual
    left, first, count = np.empty((0, 3)), np.empty(0, np.int64), np.empty(0, np.int64)
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, todo, number = np.array([length, 1, length * length], float), counts[length], 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while todo:
            fits = np.flatnonzero((left >= need).all(1))
            if len(fits):
                after = left[fits] - need
                score = ((after * weight) ** 2).sum(1) if by == "norm" else -(left[fits] * weight * need * weight).sum(1)
                k = fits[np.argmin(score)]
                take, sequence, rest = min(todo, int(count[k])), int(first[k]), left[k] - need
                offset = int(full[0] - left[k][0])
                first[k], count[k] = first[k] + take, count[k] - take
            else:
                each = int(min(full // need))  # of a length alone, so many share a sequence
                take, sequence, rest, offset = -(-todo // each), opened, full - need, 0
                opened += take
            rows.append((length, number, sequence, take, offset))
            todo, number = todo - take, number + take
            keep = count > 0
            if rest[0] >= 1 and rest[1] >= 1:
                left, first, count = (np.vstack([left[keep], rest]), np.append(first[keep], sequence), np.append(count[keep], take))
            else:
                left, first, count = left[keep], first[keep], count[keep]
    return np.array(rows, np.int64).reshape(-1, 5)


def fill(parts: list[Piece], capacity: tuple[int, int, int], by: str = "norm") -> list[list[Piece]]:
    """The pieces of each sequence, in order."""
    lengths = np.array([len(p[3]) for p in parts])
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    number = np.arange(len(order)) - np.searchsorted(ordered, ordered)  # among the pieces of its length
    table = plan(dict(Counter(lengths.tolist())), capacity, by=by)
    span = 1 << 40
    table = table[np.argsort(table[:, 0] * span + table[:, 1])]
    at = table[np.searchsorted(table[:, 0] * span + table[:, 1], ordered * span + number, "right") - 1]
    sequence = at[:, 2] + number - at[:, 1]
    inside = np.lexsort((at[:, 4], sequence))
    edges = np.flatnonzero(np.diff(sequence[inside], prepend=-1, append=-1))
    places = order[inside].tolist()
    return [[parts[k] for k in places[a:b]] for a, b in zip(edges, edges[1:])]


def _rows(filled: list[list[Piece]], first_id: int, is_open: bool) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(filled), 1000):
        some = filled[a:a + 1000]
        flat = [p for sequence in some for p in sequence]
        lengths = np.array([len(p[3]) for p in flat], np.int64)
        ends = np.append(0, np.cumsum([len(sequence) for sequence in some])).astype(np.int32)
        before = np.append(0, np.cumsum(lengths))
        columns = [[p[0] for p in flat], [p[1] for p in flat], [p[2] for p in flat], lengths, before[:-1] - np.repeat(before[ends[:-1]], np.diff(ends))]
        inside = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES.values())], list(_TYPES))
        ids = np.concatenate([p[3] for p in flat]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(some)) + first_id + a, pa.int64()), pa.ListArray.from_arrays(before[ends].astype(np.int32), ids),
             pa.ListArray.from_arrays(ends, inside), pa.array([is_open] * len(some), pa.bool_())], ["sequence_id", "ids", "pieces", "open"])


def _packed(parts: Iterator[Piece], capacity: tuple[int, int, int], by: str, base: int, last_open: bool, bundle: int) -> Iterator[pa.RecordBatch]:
    """Pack pieces as they come; with ``last_open``, the emptiest sequences of the end are marked as open."""
    held: list[Piece] = []
    size, number = 0, base + (TaskContext.get().partitionId() << 36)

    def close(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal held, number
        filled = sorted(fill(held, capacity, by), key=lambda s: sum(len(p[3]) for p in s))
        kept = [s for s in filled[:CARRY] if sum(len(p[3]) for p in s) < capacity[0]] if last_open or not last else []
        yield from _rows(filled[len(kept):], number, False)
        number += len(filled)
        if last:
            yield from _rows(kept, number, True)
        held = [p for s in kept for p in s]
    for part in parts:
        held.append(part)
        size += len(part[3])
        if size >= bundle:
            yield from close(False)
            size = sum(len(p[3]) for p in held)
    if held:
        yield from close(True)


def sequences(docs: DataFrame, tokenizer: str, end_id: int, tokens: int = 1024, documents: int | None = None,
              attention: int | None = None, by: str = "norm", bundle: int = BUNDLE) -> DataFrame:
    """Packed sequences (sequence_id, ids, pieces) of at most ``tokens`` ids.

    ``pieces`` says which part of which document lies where: doc_id, piece, start (ids of the
    document before it), length and offset. Defaults for the other capacities never bind: as many
    documents as tokens, and the attention cost of one document that fills the sequence.
    """
    capacity = (tokens, documents or tokens, attention or tokens * tokens)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        code = encoder(tokenizer)
        end = np.array([end_id], code.dtype).tobytes()
        for batch in batches:
            for doc_id, raw in zip(batch["doc_id"].to_pylist(), code.encode(batch["text"].to_pylist())):
                whole = np.frombuffer(raw + end, code.dtype)
                edges = [0, *range(len(whole) % tokens or tokens, len(whole) + 1, tokens)] if len(whole) > tokens else [0, len(whole)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    yield doc_id, piece, a, whole[a:b]

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for ids, pieces in zip(batch["ids"], batch["pieces"].to_pylist()):
                whole = ids.values.to_numpy()
                for p in pieces:
                    yield p["doc_id"], p["piece"], p["start"], whole[p["offset"]:p["offset"] + p["length"]]

    packed = store(id_and_text(docs).mapInArrow(lambda b: _packed(encoded(b), capacity, by, 0, True, bundle), _SEQUENCE), "sequences")
    left = packed.where("open")
    tasks = (left.agg(F.sum(F.size("ids"))).first()[0] or 0) // bundle + 1
    again = left.repartition(tasks).mapInArrow(lambda b: _packed(stored(b), capacity, by, 1 << 62, False, bundle), _SEQUENCE)
    return packed.where("not open").unionByName(again).drop("open")


def sequence_digest(packed: DataFrame) -> DataFrame:
    """Each piece in packed sequences, with the CRC-32 of its ids there as little-endian 32-bit numbers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = batch["ids"], batch["pieces"]
            inside = dict(zip(_TYPES, pieces.flatten().flatten()))
            of = np.repeat(np.arange(len(batch)), np.diff(pieces.offsets.to_numpy()))
            data = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
            begin = 4 * ((ids.offsets.to_numpy() - ids.offsets[0].as_py())[:-1][of] + inside["offset"].to_numpy())
            end = begin + 4 * inside["length"].to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([inside["doc_id"], inside["piece"], inside["start"], inside["length"], pa.array(sums, pa.int64()),
                                              batch["sequence_id"].take(pa.array(of)), inside["offset"]],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return packed.select("sequence_id", "ids", "pieces").mapInArrow(
        digest, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
