"""Ranked search of benchmark items, or any texts, in a corpus by the words they share.

A document's score adds up the impact of each distinct query word in it: the word's weight, which
falls with the number of documents that hold it, times its frequency there, damped and measured
against the document's length. All of it is integer arithmetic, so results are the same everywhere.

The corpus is read once into a stored forward index of the query words in each document. Tasks
then search it in segments of bounded size. Within a segment every word has a posting list, cut
into blocks of similar documents: each joins the most similar of a few pivots of its list. A block
stores the largest impact of every word among its documents. The sum of these over a query's words
bounds all scores in the block, so a block is left out only if this bound is below the score that
the query's result already demands, and a list only if what the lists not yet visited can add is.
The first demands come from a sample of the documents; being true scores, they lose no result and
keep what tasks return small however many tasks there are.

Queries whose words exceed ``MAX_PAIRS`` are searched in several passes, so what tasks receive
is bounded. NULL text has no words. Rows that share an item id are one query; items without an id
are left out. Documents without an id count in the statistics but can't be results. Repeated
documents are ranked each on their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.llm.decontamination import words
from casetrail.llm.tables import id_and_text, store

TOP = 50
MAX_PAIRS = 1 << 16  # query words in one pass
CELLS = 1 << 24  # documents x words of a segment
BLOCK = 16  # documents of a block, on average
SAMPLE = 64  # one document in so many gives the first demands
_HIT = "item long, doc_id long, score long"


def query_words(items: DataFrame) -> DataFrame:
    """(item_id, word): the distinct words of each item."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, w) for i, t in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()) for w in set(words(t))]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())],
                                             ["item_id", "word"])
    rows = id_and_text(items.select(F.col("item_id").alias("doc_id"), "text")).withColumnRenamed("doc_id", "item_id")
    return rows.where("item_id is not null").mapInArrow(cut, "item_id long, word binary").distinct()


def forward_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, words, often): each document's number of words, and which query words it has how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = known.value
        for batch in batches:
            found = [words(t) for t in batch["text"].to_pylist()]
            kept = [[ids[w] for w in f if w in ids] for f in found]
            places = np.repeat(np.arange(len(kept)), [len(k) for k in kept]) * len(ids)
            cell, often = np.unique(places + np.fromiter((i for k in kept for i in k), np.int64, len(places)), return_counts=True)
            ends = np.searchsorted(cell, np.arange(len(kept) + 1) * len(ids)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(f) for f in found], pa.int64()),
                 pa.ListArray.from_arrays(ends, (cell % max(len(ids), 1)).astype(np.int32)), pa.ListArray.from_arrays(ends, often.astype(np.int32))],
                ["doc_id", "n", "words", "often"])
    return id_and_text(docs).mapInArrow(index, "doc_id long, n long, words array<int>, often array<int>").where("n > 0")


class Searcher:
    """Searches segments of documents for many queries and keeps the best of each.

    ``queries`` has a row for each word and a column for each query; ``weights`` are the words'.
    """

    def __init__(self, queries: np.ndarray, weights: np.ndarray, documents: int, length: int, demands: np.ndarray, top: int = TOP):
        self.queries, self.weights, self.top = queries.astype(float), weights, top
        self.documents, self.length = documents, length
        self.demands = np.maximum(demands, 1).astype(float)  # a score of 0 is no result
        self.order = np.argsort(-weights, kind="stable")  # rare words first: short lists raise the demands
        self.asked = [np.flatnonzero(row) for row in queries]
        self.best = np.empty((3, 0), np.int64)  # query, document, score

    def impacts(self, n: np.ndarray, row: np.ndarray, word: np.ndarray, often: np.ndarray) -> np.ndarray:
        """Documents x words. Scores stay far below 2^53, so doubles hold them exactly."""
        norm = 100 - 50 + (50 * n * self.documents) // self.length
        out = np.zeros((len(n), len(self.weights)))
        out[row, word] = self.weights[word] * ((1_000_000_000 * often) // (1000 * often + 20 * norm[row]))
        return out

    def add(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Search one segment and merge what it adds to the best documents of each query."""
        if len(ids) > self.top:  # demands that the first documents already set
            first = np.partition(impacts[:4 * self.top] @ self.queries, -self.top, axis=0)[-self.top]
            self.demands = np.maximum(self.demands, first)
        most = impacts.max(axis=0, initial=0)
        rest = most @ self.queries  # what lists not yet visited can add
        found = []
        for word in self.order:
            asked = self.asked[word]
            active = asked[rest[asked] >= self.demands[asked]]
            rest[asked] -= most[word]
            if most[word] and len(active):
                found += self._visit(impacts, word, active)
        if found:
            query, row, score = np.unique(np.concatenate(found, axis=1), axis=1)  # met in several lists
            self._merge(np.stack([query, ids[row], score]))

    def _visit(self, impacts: np.ndarray, word: int, active: np.ndarray) -> list[np.ndarray]:
        """Matches in the blocks of a posting list whose summaries don't rule them out."""
        documents = np.flatnonzero(impacts[:, word])
        asking = self.queries[:, active]
        coordinates = np.flatnonzero(asking.any(axis=1))  # all that these queries add up
        asking, vectors = asking[coordinates], impacts[np.ix_(documents, coordinates)]
        starts = np.zeros(1, np.int64)
        if len(documents) > BLOCK:
            pivots = vectors[::BLOCK]
            nearest = np.argmax(vectors @ (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).T, axis=1)
            order = np.argsort(nearest, kind="stable")
            documents, vectors = documents[order], vectors[order]
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        summaries = np.maximum.reduceat(vectors, starts, axis=0)
        open_blocks = summaries @ asking >= self.demands[active]
        wanted = np.repeat(open_blocks, np.diff(starts, append=len(documents)), axis=0)
        rows = np.flatnonzero(wanted.any(axis=1))
        scores = vectors[rows] @ asking
        row, column = np.nonzero(wanted[rows] & (scores >= self.demands[active]))
        return [np.stack([active[column], documents[rows[row]], scores[row, column].astype(np.int64)])] if len(row) else []

    def _merge(self, new: np.ndarray) -> None:
        """Keep the ``top`` highest scores of each query, equal ones by ascending document."""
        both = np.concatenate([self.best, new], axis=1)
        both = both[:, np.lexsort((both[1], -both[2], both[0]))]
        begin = np.searchsorted(both[0], np.arange(self.queries.shape[1] + 1))
        rank = np.arange(both.shape[1]) - begin[both[0]]
        self.best = both[:, rank < self.top]
        last = both[:, rank == self.top - 1]
        self.demands[last[0]] = np.maximum(self.demands[last[0]], last[2])


def _search(index: DataFrame, make) -> DataFrame:
    """(item, doc_id, score): the best documents of each task for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = make()
        size = max(1, CELLS // max(1, len(searcher.weights)))
        held: list[pa.RecordBatch] = []

        def search() -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            for part in (rows.slice(a, size) for a in range(0, len(rows), size)):
                lists = part["words"].combine_chunks()
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                often = part["often"].combine_chunks().flatten().to_numpy().astype(np.int64)
                searcher.add(part["doc_id"].to_numpy(), searcher.impacts(part["n"].to_numpy(), row, lists.flatten().to_numpy(), often))
            held.clear()
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                search()
        if held:
            search()
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in searcher.best], ["item", "doc_id", "score"])
    return index.where("doc_id is not null").mapInArrow(run, _HIT)


def _search_pass(docs: DataFrame, asked: list, top: int) -> DataFrame:
    spark = docs.sparkSession
    items = sorted({r["item_id"] for r in asked})
    column = {item: k for k, item in enumerate(items)}
    vocabulary = {w: k for k, w in enumerate(sorted({bytes(r["word"]) for r in asked}))}
    queries = np.zeros((len(vocabulary), len(items)), bool)
    for r in asked:
        queries[vocabulary[bytes(r["word"])], column[r["item_id"]]] = True

    index = store(forward_index(docs, vocabulary), "forward-index")
    documents, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = dict(map(tuple, index.select(F.explode("words").alias("w")).groupBy("w").count().collect()))  # a row for each query word
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(k, 0) + 1))) for k in range(len(vocabulary))], np.int64)

    shared = spark.sparkContext.broadcast((queries, weights))
    sample = _search(index.where(f"pmod(xxhash64(doc_id), {SAMPLE}) = 0"),
                     lambda: Searcher(*shared.value, documents, length, np.zeros(len(items)), top))
    demands = np.zeros(len(items))
    for item, score in _best(sample, top).where(f"rank = {top}").select("item", "score").collect():  # a row for each item
        demands[item] = score
    hits = _search(index, lambda: Searcher(*shared.value, documents, length, demands, top))
    names = spark.createDataFrame([(k, i) for i, k in column.items()], "item long, item_id long")
    return _best(hits, top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _best(hits: DataFrame, top: int) -> DataFrame:
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= top)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents (doc_id, text) of each item (item_id, text)."""
    asked = store(query_words(items), "query-words")
    passes = asked.count() // max_pairs + 1
    found = None
    for k in range(passes):
        part = asked.where(F.expr(f"pmod(xxhash64(item_id), {passes}) = {k}")).collect()
        if part:
            hits = _search_pass(docs, part, top)
            found = hits if found is None else found.unionByName(hits)
    return found if found is not None else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
