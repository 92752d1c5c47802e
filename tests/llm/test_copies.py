"""Duplicate search against brute force, on rows built here."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from casetrail.llm.exact_copies import drop_exact_copies, exact_copies
from casetrail.llm.near_copies import PART, drop_near_copies, joining_links, near_copies, shingles
from casetrail.llm.repeated_passages import divide, multikey_quicksort, remove_repeats
from casetrail.operators.components import connected_components

SCHEMA = "doc_id long, text string, N_chars string, row string"


def _words(rng, n):
    return [rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz ä ß".split()) + str(rng.randrange(50)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: empty, NULL, tiny and long ones, copies, near copies and a shared line."""
    rng = random.Random(5)
    line = " ".join(_words(rng, 8))
    texts = [None, "", " \n", "one", "one", "One", "one two three four five", "one two three four five six"]
    for n in (12, 30, 90, 400, 3000):
        base = _words(rng, n)
        texts += [" ".join(base)] * 2
        for edits in (1, 1, n // 30, n // 12):
            other = list(base)
            for _ in range(edits):
                other[rng.randrange(n)] = "new"
            texts.append(" ".join(other))
    texts += [f"{line} {' '.join(_words(rng, n))}" for n in (3, 3, 10, 10, 60, 60)] + ["x" * 9000, "x" * 9001, "x" * 9000]
    return [(i, t, "c", "r") for i, t in enumerate(texts)]


def test_exact_copies(spark, rows):
    rows = rows + [rows[3], (None, "one", "c", "r"), (None, None, None, None)]
    got = exact_copies(spark.createDataFrame(rows, SCHEMA), block_bytes=64).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(doc_id)
    for r in got:
        same = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((d for d in same if d is not None), default=None), len(same))
    assert sum(r.kept for r in got) == len(groups)


def test_drop_exact_copies_keeps_one_row_and_all_columns(spark, rows):
    docs = spark.createDataFrame(rows + [rows[-1], rows[-1]], SCHEMA)
    kept = drop_exact_copies(docs)
    assert kept.schema == docs.schema
    assert kept.count() == len({t or "" for _, t, *_ in rows})


@pytest.mark.parametrize("part", [PART, 300])
def test_near_copies_match_all_pairs(spark, rows, part):
    rng = random.Random(9)
    base, passage = _words(rng, 150), _words(rng, 40)
    for i in range(1000, 1090):  # near copies of one text, many too far from each other, and shorter and shorter ones
        other = list(base) if i % 3 else base[:150 - i % 60]
        for _ in range(rng.randrange(9)):
            other[rng.randrange(len(other))] = f"new{rng.randrange(40)}"
        rows = rows + [(i, " ".join(other), "c", "r")]
    rows = rows + [(i, " ".join(passage + _words(rng, 60)), "c", "r") for i in range(2000, 2060)]  # unrelated but for a passage
    sets = {i: set(shingles(t or "").tolist()) for i, t, *_ in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = near_copies(spark.createDataFrame(rows, SCHEMA), part).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_links_join_long_texts_and_stay_few():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1 << 62, 3000))
    sets = [np.unique(np.concatenate([rng.choice(base, 3000 - 60 * (i % 12), replace=False), rng.integers(0, 1 << 62, 20 * (i % 12))])) for i in range(60)]
    sets += [np.unique(np.concatenate([base[:50], rng.integers(0, 1 << 62, 2000)])) for _ in range(200)]  # a passage in unrelated texts
    links = joining_links(np.arange(260), np.arange(260), np.ones(260, bool), np.concatenate(sets), np.cumsum([len(s) for s in sets]))
    similar = {(a, b) for a, b in combinations(range(260), 2)
               if 100 * (n := len(np.intersect1d(sets[a], sets[b]))) >= 75 * (len(sets[a]) + len(sets[b]) - n)}
    assert {tuple(sorted(link)) for link in links} <= similar and len(links) < 60
    parts = []  # what is joined, with all similar pairs and with the links alone
    for pairs in (similar, links):
        label = list(range(260))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        parts.append({frozenset(i for i, x in enumerate(label) if x == y) for y in label})
    assert parts[0] == parts[1]


def test_near_copies_of_odd_tables(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_copies(empty).count() == drop_near_copies(empty).count() == exact_copies(empty).count() == 0
    repeated = spark.createDataFrame([rows[10], rows[10], (None, rows[10][1], None, None)], SCHEMA)
    assert [r.kept for r in near_copies(repeated).collect()] == [True] * 3


def test_shingles_count_words():
    assert [len(shingles(t)) for t in ("", " ", "a b", "A b c d e", "a b c d e f", "a a a a a a a")] == [0, 0, 1, 1, 2, 1]
    assert (shingles("A b") == shingles("a\tB")).all() and (shingles("Ä b") != shingles("ä b")).all()


def _brute_force(texts, length):
    seen = {}
    for t in texts:
        for p in range(len(t) - length + 1):
            seen[t[p:p + length]] = seen.get(t[p:p + length], 0) + 1
    out = []
    for t in texts:
        gone = set()
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone.update(range(p, p + length))
        out.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    new = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [new(n) for n in (39, 40, 41, 60, 150)]
    texts = [None, "", "short", "ab" * 100, new(300)]
    for _ in range(60):
        part = rng.choice(shared)
        a = rng.randrange(len(part) // 2)
        texts.append(new(rng.randrange(60)) + part[a:] + new(rng.randrange(60)) + rng.choice(shared)[:rng.randrange(150)])
    texts += [texts[-1], texts[-2]]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 40, 20).collect()}
    raw = [(t or "").encode() for t in texts]
    assert [bytes(got[i].kept) for i in range(len(texts))] == _brute_force(raw, 40)
    assert all(got[i].n_bytes == len(t) for i, t in enumerate(raw))


def test_a_passage_in_many_surroundings_is_compared_in_parts(spark):
    rng = random.Random(8)
    new = lambda n: "".join(rng.choice("ab") for _ in range(n))
    passage, ends = new(33), [new(30) for _ in range(6)]
    texts = []
    for _ in range(400):  # most texts differ next to the passage, some agree with others on either side
        left, right = rng.choice(ends)[rng.randrange(30):], rng.choice(ends)[:rng.randrange(30)]
        texts.append(new(rng.randrange(25)) + left + passage[rng.randrange(4):33 - rng.randrange(4)] + right + new(rng.randrange(25)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, 40, 20, group=5).collect()}
    assert [got[i] for i in range(len(texts))] == _brute_force([t.encode() for t in texts], 40)

    rows = [(1, i, 1, 300, new(20).encode(), b"x" * 20 + new(20).encode()) for i in range(300)]
    suffixes = spark.createDataFrame(rows, "gram long, around long, often long, classes long, before binary, after binary")
    groups, _ = divide(suffixes, 40, 20, 5)
    assert 1 < max(r["count"] for r in groups.groupBy("part").count().collect()) <= 5


def test_multikey_quicksort():
    rng = random.Random(1)
    strings = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(30))) for _ in range(500)]
    ordered = [strings[i] for i in multikey_quicksort(strings)]
    pad = lambda s: s.ljust(40, b"\0")
    assert sorted(ordered) == sorted(strings) and [pad(s) for s in ordered] == sorted(map(pad, strings))


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(150)] + [(900, 800), (800, 700), (5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(151)} | {900: 700, 800: 700, 700: 700}
