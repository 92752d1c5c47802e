"""Finding benchmark questions and answers inside training documents.

Documents and items are normalised alike: A-Z lower-cased, words of ASCII letters, digits and
all characters beyond ASCII. Every run of WINDOW consecutive words of an item (the whole item
if it is shorter) is a pattern of one Aho-Corasick automaton, and each document is scanned once.
The automaton's letters are numbers of the items' words, so it has a node for each word of a
pattern. Matches are word numbers, which are mapped back to character spans of the original text.

The automaton is built in each Python worker from broadcast item texts. Benchmarks beyond
``block_bytes`` are dealt into blocks of that size, so neither the broadcasts nor the automata
grow with the benchmark. Each block's automaton then scans SCAN_BYTES of texts before the next one's.

A text without words, or NULL, has no hits. Items without an id or without words are left out;
repeated items count once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.tables import id_and_text, keep_texts, larger_batches

WINDOW = 13
MIN_SHARE = 20  # contaminated: at least one word in 20 is hit
BLOCK_BYTES = 4 << 20
SCAN_BYTES = 64 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))
_UNKNOWN = 0  # the number of all words that are in no item
_automata: dict[str, tuple[ahocorasick.Automaton, dict[bytes, int]]] = {}


def words(text: str) -> list[bytes]:
    """Normalised words of a text, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def build_automaton(items: list[tuple[int, str]], window: int = WINDOW) -> tuple[ahocorasick.Automaton, dict[bytes, int]]:
    """The automaton and the numbers of the words; matches give (words in the window, ids of the items that have it)."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[int]] = {}
    for item_id, text in items:
        found = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
        for i in range(max(1, len(found) - window + 1) if found else 0):
            owners.setdefault(tuple(found[i:i + window]), set()).add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (len(pattern), ids))
    if owners:
        automaton.make_automaton()
    return automaton, numbers


def _blocks(benchmark: DataFrame, block_bytes: int) -> list:
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    sc = benchmark.sparkSession.sparkContext
    dealt = [items.where(F.expr(f"pmod(xxhash64(item_id, text), {count}) = {b}")) for b in range(count)]
    return [(uuid.uuid4().hex, sc.broadcast([tuple(r) for r in part.collect()])) for part in dealt]


def _scanner(blocks: list, window: int):
    def automaton(key, items):
        if key not in _automata:
            _automata.clear()  # one at a time
            _automata[key] = build_automaton(items.value, window)
        return _automata[key]

    def scan(texts: list[str]) -> list[tuple[int, np.ndarray | None, list[int]]]:
        """Per text: its number of words, which words are hit (None: none), ids of items found."""
        found = [words(t) for t in texts]
        hits: list = [None] * len(texts)
        items: list[set[int]] = [set() for _ in texts]
        for block in blocks:
            machine, numbers = automaton(*block)
            if not numbers:
                continue
            for k, parts in enumerate(found):
                matches = list(machine.iter(tuple([numbers.get(w, _UNKNOWN) for w in parts]))) if parts else []
                if matches and hits[k] is None:
                    hits[k] = np.zeros(len(parts), bool)
                for last, (size, owners) in matches:
                    hits[k][last - size + 1:last + 1] = True
                    items[k] |= owners
        return [(len(p), h, sorted(i)) for p, h, i in zip(found, hits, items)]
    return scan


def is_contaminated(n_words: int, n_hit: int) -> bool:
    return n_hit > 0 and MIN_SHARE * n_hit >= n_words


def _spans(text: str, hit: np.ndarray | None) -> list[dict]:
    """Maximal runs of hit words as character offsets of the original text."""
    if hit is None:
        return []
    places = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


_LOWER = {i: i + 32 for i in range(65, 91)}


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (ids found), spans (start, end) and contaminated."""
    blocks = _blocks(benchmark, block_bytes)
    scan = _scanner(blocks, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in larger_batches(batches, SCAN_BYTES) if len(blocks) > 1 else batches:
            texts = batch["text"].to_pylist()
            rows = scan(texts)
            n_hit = [0 if h is None else int(h.sum()) for _, h, _ in rows]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([n for n, _, _ in rows], pa.int64()), pa.array(n_hit, pa.int64()),
                pa.array([i for _, _, i in rows], pa.list_(pa.int64())),
                pa.array([_spans(t, h) for t, (_, h, _) in zip(texts, rows)],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([is_contaminated(n, k) for (n, _, _), k in zip(rows, n_hit)], pa.bool_())],
                ["doc_id", "n_words", "n_hit", "items", "spans", "contaminated"])
    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<long>, "
                                             "spans array<struct<start:int,end:int>>, contaminated boolean")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    blocks = _blocks(benchmark, block_bytes)
    scan = _scanner(blocks, window)
    return keep_texts(docs, lambda texts: [not is_contaminated(n, 0 if h is None else int(h.sum()))
                                           for n, h, _ in scan(texts)], SCAN_BYTES if len(blocks) > 1 else 0)
