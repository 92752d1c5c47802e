"""Ranked search against scores computed for every pair."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from casetrail.llm import lexical_search
from casetrail.llm.decontamination import words
from casetrail.llm.lexical_search import Searcher, ranked_search

DOCS, ITEMS = "doc_id long, text string, rank string", "item_id long, text string, score string"


def _expected(docs, items, top):
    terms = [Counter(words(t or "")) for _, t in docs]
    sizes = [sum(c.values()) for c in terms]
    documents, length = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(w for c in terms for w in c)
    queries = {}
    for item, text in items:
        if item is not None:
            queries.setdefault(item, set()).update(words(text or ""))
    out = []
    for item, asked in queries.items():
        scores = []
        for (doc, _), found, n in zip(docs, terms, sizes):
            norm = 100 - 50 + (50 * n * documents) // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1)))
                        * ((10**9 * found[w]) // (1000 * found[w] + 20 * norm)) for w in asked if w in found)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with frequent and rare words, copies, ties, and rows without id or text."""
    rng = random.Random(2)
    say = lambda n: " ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(n))
    docs = [(i, say(rng.randrange(1, 120))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(None, docs[5][1]), (2000, None), (2001, " \n"), (2002, "É w1 W2 ß"), docs[7], docs[7]]
    items = [(i, say(rng.randrange(1, 30))) for i in range(25)] + [(90, None), (91, "unheard"), (None, "w1"), (92, "é É w2"), (3, "w250 w251"), (4, docs[5][1])]
    return docs, items


@pytest.mark.parametrize(("top", "pairs", "cells"), [(5, 1 << 16, 1 << 24), (50, 40, 5000)])
def test_search_equals_scoring_every_document(spark, rows, monkeypatch, top, pairs, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)  # small segments
    docs, items = rows
    found = ranked_search(spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(3),
                          spark.createDataFrame([(*i, "x") for i in items], ITEMS), top, pairs)
    assert sorted(map(tuple, found.collect())) == _expected(docs, items, top)


def test_search_of_empty_tables(spark, rows):
    docs, items = spark.createDataFrame([(*d, "x") for d in rows[0]], DOCS), spark.createDataFrame([(*i, "x") for i in rows[1]], ITEMS)
    assert ranked_search(docs.limit(0), items).count() == ranked_search(docs, items.limit(0)).count() == 0


def test_blocks_below_the_demand_are_left_out():
    rng = np.random.default_rng(4)
    impacts = np.where(rng.random((400, 40)) < 0.2, rng.integers(1, 1000, (400, 40)), 0).astype(float)
    impacts[:60] *= 50  # the documents that will be asked for
    queries = rng.random((40, 12)) < 0.3
    searcher = Searcher(queries, np.arange(40, 0, -1), 400, 4000, np.zeros(12), top=10)
    visited = []
    inner = searcher._visit
    searcher._visit = lambda *a: visited.append(inner(*a)) or visited[-1]
    searcher.add(np.arange(400), impacts)
    scores = impacts @ queries
    for q in range(12):
        best = sorted(zip(-scores[:, q], range(400)))[:10]
        assert [(-s, d) for s, d in zip(searcher.best[2][searcher.best[0] == q], searcher.best[1][searcher.best[0] == q])] == best
    assert len(visited) < 40  # the last lists can add too little
