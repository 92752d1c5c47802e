"""Removing passages that occur more than once, by sorting sampled suffixes.

A passage counts if LENGTH bytes of it also start anywhere else. Sorting the suffix at every byte
of a large corpus is too much, so suffixes are sampled by content: of all strings of GRAM bytes in
a window of LENGTH, the one with the smallest hash marks the window, so equal windows are marked
at the same place. Two windows can only be equal if the suffixes at their marks begin alike.

1. Marks with equal strings are grouped. Marks whose whole surroundings are equal form a class,
   and one member stands for it.
2. Groups of more than GROUP classes, as around a licence that many documents quote, are divided
   by the text next to the shared string until each part fits in memory (see ``divide``).
3. Where a group has several classes, their suffixes are dealt to sorted buckets by their leading
   bytes, split at sampled values. A group is in one bucket, so no match crosses a boundary. Each
   bucket sorts its suffixes by multikey quicksort; neighbours tell how far texts agree to the
   right, and the same sort of the reversed text before them to the left.
4. Each class learns which windows around its mark are repeated, and its members' documents
   lose them.

All texts are judged as UTF-8 bytes on the input. NULL text is empty. Matches never cross
documents. Repeated rows are copies of each other, so long ones lose everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.tables import id_and_text, store

LENGTH = 400
GRAM = 200
GROUP = 4096  # classes compared in memory at once, of at most LENGTH + GRAM bytes each
STRETCH = 1 << 21  # bytes hashed at once
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position, joined from strings of doubling length."""
    part, length, done, total = _CODES[data], 1, 0, None
    while True:
        if size & length:
            total = part.copy() if total is None else (total[:len(part) - done] * _MIX) ^ (part[done:] + (total[:len(part) - done] >> np.uint64(31)))
            done += length
        if done == size:
            total ^= total >> np.uint64(32)
            return total * _MIX
        longer = part[:-length] * _MIX
        longer ^= longer >> np.uint64(29)
        longer += part[length:]
        part, length = longer, length * 2


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    length = 1
    while 2 * length <= size:
        values, length = np.minimum(values[:-length], values[length:]), 2 * length
    return np.minimum(values[:len(values) - (size - length)], values[size - length:]) if size > length else values


def marks(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Positions and string hashes of the marks of all windows of a text."""
    at, keys, data = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], np.frombuffer(text, np.uint8)
    for begin in range(0, len(data) - length + 1, STRETCH):
        hashes = _gram_hashes(data[begin:begin + STRETCH + length - 1], gram)
        low = np.uint64((1 << 22) - 1)
        ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # the leftmost of equal ones
        found = np.unique(_window_minimum(ranked, length - gram + 1) & low).astype(np.int64)
        at.append(found + begin)
        keys.append(hashes[found])
    position, first = np.unique(np.concatenate(at), return_index=True)
    return position, np.concatenate(keys)[first]


def multikey_quicksort(strings: list[bytes]) -> list[int]:
    """Order of byte strings: three-way partitions by eight bytes, equal parts going on to the next eight."""
    order: list[int] = []
    todo = [(list(range(len(strings))), 0)]
    while todo:
        part, depth = todo.pop()
        if len(part) < 2 or depth > 0 and not any(len(strings[i]) >= depth for i in part):
            order += part
            continue
        pivot = strings[part[len(part) // 2]][depth:depth + 8]
        sides: tuple[list, list, list] = ([], [], [])
        for i in part:
            here = strings[i][depth:depth + 8]
            sides[(here > pivot) - (here < pivot) + 1].append(i)
        todo += [(sides[2], depth), (sides[1], depth + 8), (sides[0], depth)]
    return order


def _table(strings: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(len(strings), width)


def _common(table: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of rows a and b."""
    differ = np.column_stack([table[a] != table[b], np.ones(len(a), bool)]).argmax(1)
    return np.minimum(differ, np.minimum(sizes[a], sizes[b]))


def repeated_windows(before: list[bytes], after: list[bytes], often: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeated windows around marks with one string start before the mark: least and most.

    ``before`` is the text in front of each mark, reversed, ``after`` that from the mark on. The most
    is below the least where no window is repeated. A class met more than ``often`` once repeats itself.
    """
    n_before, n_after = (np.array([len(s) for s in x]) for x in (before, after))
    least, most = np.full(len(after), length), np.full(len(after), -1)
    own = (often > 1) & (n_before + n_after >= length)
    least[own], most[own] = length - n_after[own], n_before[own]
    if len(after) < 2:
        return least, most
    order = np.array(multikey_quicksort(after))
    agree = _common(_table(after, length), n_after, order[:-1], order[1:])
    left, rank = _table(before, length), np.empty(len(before), np.int64)
    rank[multikey_quicksort(before)] = np.arange(len(before))
    for need in np.unique(agree):  # suffixes that agree on at least this many bytes are runs of the order
        run = np.concatenate([[0], np.cumsum(agree < need)])
        by_left = order[np.lexsort((rank[order], run))]
        run = np.sort(run)
        same = _common(left, n_before, by_left[:-1], by_left[1:])
        same[run[:-1] != run[1:]] = -1
        far = np.full(len(order), -1)
        far[by_left[:-1]] = same
        far[by_left[1:]] = np.maximum(far[by_left[1:]], same)
        good = far >= length - need
        least[good] = np.minimum(least[good], length - need)
        most[good] = np.maximum(most[good], far[good])
    return least, most


def divide(suffixes: DataFrame, length: int, gram: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Groups of at most ``most`` classes to compare, and the windows found repeated on the way.

    A window starts 0 to ``length - gram`` bytes before its mark. A large group is divided by halves
    of this range: windows that start ``low`` to ``high`` bytes before the mark can only be equal if the
    ``low`` bytes before it and the ``length - high`` from it on are. Classes that agree on all text that
    a range can reach have all its windows in common, and one of them goes on for the rest. In a range
    of one start all classes agree, so the division ends.
    """
    least, far = (length - F.length("after")).cast("long").alias("least"), F.length("before").cast("long").alias("most")
    columns = ["part", "gram", "around", "often", "before", "after"]
    suffixes = suffixes.withColumn("part", F.col("gram"))
    groups = suffixes.where(F.col("classes") <= most).select(columns)
    large = suffixes.where(F.col("classes") > most).withColumn("low", F.lit(0)).withColumn("high", F.lit(length - gram))
    repeated = large.where("often > 1").select("gram", "around", least, far)
    while not large.isEmpty():
        ranges = F.expr("explode(array(struct(low, (low + high) div 2 as high), struct((low + high) div 2 + 1 as low, high)))")
        halves = (large.select("part", "gram", "around", "before", "after", ranges.alias("r"))
                  .select("part", "gram", "around", "before", "after", F.col("r.low").cast("int").alias("low"), F.col("r.high").cast("int").alias("high"))
                  .where(f"length(before) >= low and length(after) >= {length} - high")
                  .select(F.expr(f"xxhash64(part, low, substring(before, 1, low), substring(after, 1, {length} - high))").alias("part"),
                          "gram", "around", F.lit(1).cast("long").alias("often"), F.expr("substring(before, 1, high)").alias("before"),
                          F.expr(f"substring(after, 1, {length} - low)").alias("after"), "low", "high"))
        named = store(halves.select("part", F.xxhash64("before", "after").alias("reach"), "gram", "around", least, far), "suffix-halves")
        kinds = store(named.groupBy("part", "reach").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("around")), "suffix-kinds")
        repeated = repeated.union(named.join(kinds.where("n > 1").select("part", "reach"), ["part", "reach"]).select("gram", "around", "least", "most"))
        sizes = kinds.groupBy("part").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
        parts = store(halves.join(kinds.join(sizes, "part").select("part", "around", "classes"), ["part", "around"]), "suffix-parts")
        groups = groups.union(parts.where(F.col("classes") <= most).select(columns))
        large = parts.where(F.col("classes") > most)
    return groups, repeated


def _with_tag(docs: DataFrame) -> DataFrame:
    """doc_id and tag tell documents apart; rows equal in both have the same text and the same result."""
    return id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("tag", F.xxhash64("text"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, group: int = GROUP) -> DataFrame:
    """(doc_id, tag, spans): per document with repeated passages, overlapping [start, end) byte spans."""
    room = length - gram

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for doc_id, text, tag in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["tag"].to_pylist()):
                if len(text) < length:
                    continue
                at, keys = marks(text, length, gram)
                front, back = np.minimum(at, room), np.minimum(len(text) - at, length)
                around = [xxhash.xxh3_64_intdigest(text[p - f:p + b], f) >> 1 for p, f, b in zip(at.tolist(), front.tolist(), back.tolist())]
                for column, values in zip(columns, ([doc_id] * len(at), [tag] * len(at), at, (keys >> np.uint64(1)).astype(np.int64), around, front, back)):
                    column.append(np.asarray(values, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns],
                                             ["doc_id", "tag", "at", "gram", "around", "front", "back"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["places"].to_pylist()):
                for p in places:
                    rows.append((p["gram"], p["around"], p["often"], p["classes"], text[max(0, p["at"] - room):p["at"]][::-1], text[p["at"]:p["at"] + length]))
            types = [pa.int64()] * 4 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                             ["gram", "around", "often", "classes", "before", "after"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("part", "gram", "around", "often", "before", "after"))))
        found: list[tuple] = []
        for _, alike in groupby(rows, key=lambda r: r[0]):
            _, grams, around, often, before, after = zip(*alike)
            least, most = repeated_windows(before, after, np.array(often), length)
            found += [(g, a, x, y) for g, a, x, y in zip(grams, around, least.tolist(), most.tolist()) if x <= y]
            if len(found) > 10_000:
                yield ranges(found)
                found = []
        yield ranges(found)

    def ranges(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(4)], ["gram", "around", "least", "most"])

    tagged = _with_tag(docs)
    found = store(tagged.mapInArrow(mark, "doc_id long, tag long, at long, gram long, around long, front long, back long"), "suffix-marks")
    classes = found.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("often"), *(F.first(c).alias(c) for c in ("doc_id", "tag", "at", "front", "back")))
    groups = classes.groupBy("gram").agg(F.count(F.lit(1)).alias("classes"), F.sum("often").alias("all")).where("`all` > 1")
    classes = store(classes.join(groups.drop("all"), "gram"), "suffix-classes")

    alone = classes.where("classes = 1").select("gram", "around", (length - F.col("back")).alias("least"), F.col("front").alias("most")).where("least <= most")
    places = (classes.where("classes > 1").groupBy("doc_id", "tag")
              .agg(F.collect_list(F.struct("gram", "around", "often", "classes", "at")).alias("places")))
    suffixes = store(tagged.join(places, ["doc_id", "tag"]).select("text", "places")
                     .mapInArrow(cut, "gram long, around long, often long, classes long, before binary, after binary"), "suffixes")
    groups, repeated = divide(suffixes, length, gram, group)
    compared = (groups.repartitionByRange(F.substring("after", 1, gram), "part").sortWithinPartitions("part")
                .mapInArrow(compare, "gram long, around long, least long, most long"))
    return (found.join(alone.union(compared).union(repeated), ["gram", "around"])
            .groupBy("doc_id", "tag")
            .agg(F.collect_set(F.struct((F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least") + length).alias("end"))).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, group: int = GROUP) -> DataFrame:
    """Per input row: doc_id, n_bytes, removed (maximal byte spans) and kept (the remaining bytes)."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                merged: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for m in merged for x in m), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged])
                sizes.append(len(text))
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "removed", "kept"])
    joined = _with_tag(docs).join(repeated_spans(docs, length, gram, group), ["doc_id", "tag"], "left").select("doc_id", "text", "spans")
    return (joined.mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
            .withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id"))))
