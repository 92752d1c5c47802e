"""Near duplicates from bottom-k sketches of word shingles.

A document's set holds its distinct 5-word shingles. One hash function orders all shingles, and a
document's sketch retains the smallest. Documents that retain the same values meet in inverted
lists. There, the overlap of two sketches, and for long texts the sketch of their union, says
which pairs may be similar; these are confirmed on their full sets.

For two sets of similarity J, each of the smallest values of their union is in both with chance
J, so a pair at 0.75 has no common key with a chance below 1e-7 for long texts, 1e-5 for short
ones. Keys are pairs of adjacent retained values, or single ones for short texts: a line or
passage that unrelated documents share gives them few common keys.

Equal sets are one class with one representative. A group of near copies fills dozens of lists
with the same members, so lists with the same smallest member are looked through together, each
text once. Members are compared only with those that no link has joined them to yet, and only links
that join are given out, at most one for each member. Groups with more than ``PART`` shingles are
dealt into parts, each with the smallest member as their common point. What then still lies outside
that member's component is compared with all other parts.

NULL text counts as empty. A text without words is linked with nothing, and so is a row without
an id. Rows that share an id are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.tables import id_and_text, store
from casetrail.operators.components import connected_components

WORDS = 5
SIMILAR = 75  # per cent
KEYS = 33  # retained values that make keys
SHORT = 28  # sets up to this size have keys of single values
PAIRED = 21  # sets from this size on have keys of adjacent values; linked sets share one of the two kinds
SKETCH = 64
UNSURE = 29  # common values in a union sketch of SKETCH that a similar pair has but for a chance of 1e-7
LONG = 1000  # shingles from which drawing the union's sketch is cheaper than comparing the sets
PART = 1 << 20  # shingles compared in one task
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 63-bit hashes of a text's shingles; a text of fewer words is one shingle."""
    found = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z and ASCII white space only
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    out = hashes[:len(hashes) - size + 1].copy()
    for k in range(1, size):
        out ^= out >> np.uint64(29)
        out *= _MIX
        out += hashes[k:len(hashes) - size + 1 + k]
    out ^= out >> np.uint64(32)
    out *= _MIX
    out ^= out >> np.uint64(29)
    return np.unique(out >> np.uint64(1))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([s[:KEYS].astype(np.int64) for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_name", "sketch"])


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_name, sketch) per row; equal set names mean equal sets, NULL an empty one."""
    return id_and_text(docs).mapInArrow(_sketch, "doc_id long, n_shingles long, set_name binary, sketch array<long>")


def _postings(classes: DataFrame) -> DataFrame:
    """(key, doc_id, n_shingles): the inverted lists."""
    keys = (f"concat(if(n_shingles <= {SHORT}, sketch, array()), if(n_shingles >= {PAIRED}, "
            f"transform(sequence(0, size(sketch) - 2), i -> xxhash64(sketch[i], sketch[i + 1])), array()))")
    return classes.select("doc_id", "n_shingles", F.explode(F.expr(keys)).alias("key"))


def _groups(classes: DataFrame) -> DataFrame:
    """(first, doc_id, n_shingles): members of lists, by the smallest member of their list."""
    postings = _postings(classes)
    lists = postings.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return postings.join(lists, "key").select("first", "doc_id", "n_shingles").distinct()


def _union_sketch(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many of the SKETCH smallest values of the union of ``one`` and each of ``others`` are in both."""
    both = np.sort(np.concatenate([np.broadcast_to(one, (len(others), len(one))), others], axis=1), axis=1)
    again = both[:, 1:] == both[:, :-1]
    rank = np.arange(1, both.shape[1]) - np.cumsum(again, axis=1)  # of the value, among the distinct ones
    return (again & (rank < SKETCH)).sum(axis=1)


def joining_links(ids: np.ndarray, components: np.ndarray, asks: np.ndarray, values: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets that join their components, each found by a member that asks.

    ``values`` holds all sets, each sorted, one after another up to its place in ``ends``.
    """
    starts = np.append(0, ends[:-1])
    sizes = ends - starts
    _, label = np.unique(components, return_inverse=True)
    distinct, values = np.unique(values, return_inverse=True)
    place = starts[:, None] + np.arange(SKETCH)
    retained = np.where(place < ends[:, None], values[np.minimum(place, len(values) - 1)], len(distinct))
    mark, links = np.zeros(len(distinct) + 1, bool), []
    for i in np.flatnonzero(asks):
        other = np.flatnonzero((label != label[i]) & (100 * np.minimum(sizes, sizes[i]) >= SIMILAR * np.maximum(sizes, sizes[i])))
        if not len(other):
            continue
        mark[retained[i, :sizes[i]]] = True
        overlap = mark[retained[other]].sum(axis=1)
        mark[retained[i]] = False
        other = other[(overlap >= UNSURE) | (np.maximum(sizes[other], sizes[i]) < SKETCH) & (overlap > 0)]
        if len(other) and sizes[i] >= LONG:
            other = other[_union_sketch(retained[i], retained[other]) >= UNSURE]
        if not len(other):
            continue
        own = values[starts[i]:ends[i]]
        mark[own] = True
        lengths = sizes[other]
        edges = np.append(0, np.cumsum(lengths))
        members = np.repeat(starts[other] - edges[:-1], lengths) + np.arange(edges[-1])
        common = np.add.reduceat(mark[values[members]].astype(np.int64), edges[:-1])
        mark[own] = False
        similar = other[100 * common >= SIMILAR * (sizes[i] + lengths - common)]
        joined, first = np.unique(label[similar], return_index=True)
        links += [(int(ids[i]), int(ids[j])) for j in similar[first]]
        label[np.isin(label, joined)] = label[i]
    return links


_SETS = ["first", "block", "part", "doc_id", "component", "asks", "shingles"]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a partition sorted by group, block and part, give the links that join; a part fits in memory."""
    def links(table: pa.Table) -> pa.RecordBatch:
        key = np.stack([table[c].to_numpy() for c in _SETS[:3]])
        edges = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1).tolist(), table.num_rows]
        sets = table["shingles"].combine_chunks()
        values, ends = sets.flatten().to_numpy(), np.cumsum(sets.value_lengths().to_numpy().astype(np.int64))
        ids, components, asks = (table[c].to_numpy() for c in _SETS[3:6])
        found = []
        for i, j in zip(edges, edges[1:]):
            if j - i > 1:
                low = ends[i - 1] if i else 0
                found += joining_links(ids[i:j], components[i:j], asks[i:j], values[low:ends[j - 1]], ends[i:j] - low)
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        last = table.slice(table.num_rows - 1)
        same = np.logical_and.reduce([table[c].to_numpy() == last[c].to_numpy() for c in _SETS[:3]])
        begin = int(np.argmax(same)) if len(same) else 0  # the last part may go on in the next batch
        if begin:
            yield links(table.slice(0, begin))
        held = table.slice(begin)
    if held is not None and held.num_rows:
        yield links(held)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingles(t).astype(np.int64) for t in batch["text"].to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within each part of each group. ``members`` has all of _SETS but the shingles."""
    rows = members.join(sets, "doc_id").select(_SETS)
    return rows.repartition("first", "block", "part").sortWithinPartitions("first", "block", "part").mapInArrow(_compare, "a long, b long")


def _class_links(classes: DataFrame, docs: DataFrame, part: int) -> DataFrame:
    """Links that join all similar classes."""
    groups = store(_groups(classes), "groups")
    wanted = groups.select("doc_id").distinct().hint("merge")  # the same plan at every size, as the ids grow with the corpus
    sets = store(docs.join(wanted, "doc_id", "left_semi").distinct().mapInArrow(_sets, "doc_id long, shingles array<long>"), "sets")

    parts = groups.groupBy("first").agg(F.ceil(F.sum("n_shingles") / part).alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), "parts")
    dealt = (groups.join(parts, "first")  # the smallest member goes to every part
             .withColumn("part", F.explode(F.when(F.col("doc_id") == F.col("first"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own)))))
    alone = dealt.select("first", F.lit(0).alias("block"), "part", "doc_id", F.col("doc_id").alias("component"), F.lit(True).alias("asks"))
    links = store(_links(alone, sets), "links")

    split = store(groups.join(parts.where("parts > 1"), "first"), "split-groups")
    if split.isEmpty():
        return links
    components = store(connected_components(links), "components")
    label = lambda name: components.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    known = (split.join(label("doc_id"), "doc_id", "left").join(label("first"), "first", "left")
             .withColumn("component", F.coalesce("of_doc_id", "doc_id")).withColumn("part", own)
             .withColumn("open", F.col("component") != F.coalesce("of_first", "first")))
    blocks = (known.where("open").groupBy("first").agg(F.ceil(F.sum("n_shingles") / part).alias("blocks")))
    known = known.join(blocks, "first")  # groups with nothing open are done
    others = known.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("asks", F.lit(False))
    asking = (known.where("open").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), "blocks"))
              .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).withColumn("asks", F.lit(True)))
    return links.union(store(_links(others.select(_SETS[:6]).union(asking.select(_SETS[:6])), sets), "links"))


def near_copies(docs: DataFrame, part: int = PART) -> DataFrame:
    """Per input row: doc_id, n_shingles, component_id (smallest id reachable over links) and kept."""
    docs = id_and_text(docs)
    drawn = store(sketches(docs), "sketches")
    named = drawn.where("set_name is not null and doc_id is not null")
    classes = store(named.groupBy("set_name").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("r"))
                    .select("set_name", "r.*"), "shingle-sets")
    same = (named.select("doc_id", "set_name").join(classes.select("set_name", F.col("doc_id").alias("b")), "set_name")
            .where("doc_id <> b").select(F.col("doc_id").alias("a"), "b"))
    links = _class_links(classes.drop("set_name"), docs, part)
    components = connected_components(links.union(same)).withColumnRenamed("node", "doc_id")
    return (drawn.select("doc_id", "n_shingles").join(components, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one document of each group, with all their columns."""
    gone = near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
