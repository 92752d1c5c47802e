"""Toxic documents by a chain of linear classifiers.

Each category has a logistic model over a text's distinct words and their first four and five
letters, which find inflected forms. The models are fitted in turn: a later one also sees the
probabilities of the earlier categories. While fitting it gets them out of fold, from models
that haven't seen the row, so it learns how far they can be trusted on new texts.

Fitting uses at most ``sample`` labelled documents, chosen by a hash of their id; scoring reads
every word of every document. FTRL keeps most weights at zero, so long clean texts don't gather
noise. NULL text is empty. Labels that are NULL or whose document is missing are left out; of
repeated labels the largest holds. A category without both kinds of rows has probability 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.tables import id_and_text, keep_texts

CATEGORIES = {"poor": "1 - quality", "toxic": "toxic"}  # in chain order: what each one is of the labels
BITS = 20
SAMPLE = 8000
FOLDS = 3
EPOCHS = 4
_word = re.compile(r"\w+")
Model = dict[int, float]  # weight by feature; -1: the bias, -2 - k: the probability of category k


def _words(text: str) -> set[str]:
    return set(_word.findall(text.lower()))


def _features(word: str) -> list[int]:
    low = (1 << BITS) - 1
    return [zlib.crc32(f"{n}{word[:n or None]}".encode()) & low for n in ((0, 4, 5) if len(word) > 5 else (0, 4) if len(word) > 4 else (0,))]


def features(text: str) -> np.ndarray:
    """Sorted distinct features of a text."""
    return np.unique(np.array([f for w in _words(text) for f in _features(w)], np.int64))


def fit(rows: list[np.ndarray], labels: np.ndarray, earlier: np.ndarray, seed: int = 0,
        alpha: float = 3.0, noise: float = 1 / 3, l2: float = 0.01) -> Model:
    """Logistic regression by FTRL-proximal steps; ``earlier`` holds a column for each earlier category.

    Chance adds up to about the square root of the number of positive rows; a feature gets a weight
    only if more than ``noise`` of that speaks for it.
    """
    if not 0 < labels.sum() < len(labels):
        return {-1: -50.0}
    l1 = max(1.0, noise * np.sqrt(labels.sum()))
    size, extra = 1 << BITS, earlier.shape[1]
    z, n = np.zeros(size + extra + 1), np.zeros(size + extra + 1)
    l1s = np.full(size + extra + 1, l1)
    l1s[size:] = 0
    weights = lambda at: np.where(np.abs(z[at]) <= l1s[at], 0, (np.sign(z[at]) * l1s[at] - z[at]) / ((1 + np.sqrt(n[at])) / alpha + l2))
    fixed = np.arange(size, size + extra + 1)
    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            at = np.concatenate([rows[i], fixed])
            x = np.ones(len(at))
            x[len(rows[i]):-1] = earlier[i]
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(len(z)))
    return {int(i): float(w[i]) for i in np.flatnonzero(w[:size])} | {-1: float(w[-1])} | {-2 - k: float(w[size + k]) for k in range(extra)}


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def predict(model: Model, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << BITS)
    own = [i for i in model if i >= 0]
    table[own] = [model[i] for i in own]
    return _sigmoid(np.array([table[r].sum() for r in rows]) + model[-1]
                    + earlier @ np.array([model.get(-2 - k, 0.0) for k in range(earlier.shape[1])]))


def fit_chain(rows: list[np.ndarray], labels: np.ndarray, folds: int = FOLDS) -> list[Model]:
    """A model for each column of ``labels``, each fitted on the earlier ones' out-of-fold probabilities."""
    fold = np.arange(len(rows)) % folds
    models, earlier = [], np.empty((len(rows), 0))
    for k in range(labels.shape[1]):
        models.append(fit(rows, labels[:, k], earlier))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(rows))
            for f in range(folds):
                seen, rest = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                part = fit([rows[i] for i in seen], labels[seen, k], earlier[seen])
                unseen[rest] = predict(part, [rows[i] for i in rest], earlier[rest])
            earlier = np.column_stack([earlier, unseen])
    return models


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES, sample: int = SAMPLE) -> list[Model]:
    """Fit the chain on at most ``sample`` labelled documents."""
    each = [F.max(F.expr(f"int({what})")).alias(f"label_{k}") for k, what in enumerate(categories.values())]
    chosen = (labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*each).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id")  # ``sample`` rows of a few numbers

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.list_(pa.int64())), *(batch[f"label_{k}"] for k in range(len(categories)))],
                ["doc_id", "features", *(f"label_{k}" for k in range(len(categories)))])
    got = (rows.mapInArrow(numbers, "doc_id long, features array<long>, " + ", ".join(f"label_{k} int" for k in range(len(categories))))
           .toArrow().sort_by("doc_id"))
    return fit_chain([np.array(x.as_py(), np.int64) for x in got["features"]],
                     np.stack([got[f"label_{k}"].to_numpy() for k in range(len(categories))], axis=1))


class Scorer:
    """Probabilities of all categories for texts; remembers which features of a word have a weight."""

    def __init__(self, models: list[Model]):
        self.models, self.known = models, {}
        self.weights = {f: np.array([m.get(f, 0.0) for m in models]) for f in set().union(*models) if f >= 0}

    def __call__(self, texts: list[str]) -> np.ndarray:
        if len(self.known) > 500_000:
            self.known.clear()
        sums, known = np.zeros((len(texts), len(self.models))), self.known
        for i, text in enumerate(texts):
            held: set[int] = set()
            for word in _words(text):
                if (some := known.get(word)) is None:
                    known[word] = some = tuple(f for f in _features(word) if f in self.weights)
                if some:
                    held.update(some)
            for f in sorted(held):
                sums[i] += self.weights[f]
        out = np.empty_like(sums)
        for k, model in enumerate(self.models):
            out[:, k] = _sigmoid(sums[:, k] + model[-1] + sum(model.get(-2 - j, 0.0) * out[:, j] for j in range(k)))
        return out


def toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES, sample: int = SAMPLE,
             threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, the probability of each category, and rejected (the last one reaches ``threshold``)."""
    models = docs.sparkSession.sparkContext.broadcast(train(docs, labels, categories, sample))
    names = [f"p_{c}" for c in categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(models.value)
        for batch in batches:
            p = scorer(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in p.T), pa.array(p[:, -1] >= threshold)],
                                             ["doc_id", *names, "rejected"])
    return id_and_text(docs).mapInArrow(score, f"doc_id long, {', '.join(n + ' double' for n in names)}, rejected boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` that the chain does not reject, with all their columns."""
    scorer = Scorer(train(docs, labels, sample=sample))
    return keep_texts(docs, lambda texts: scorer(texts)[:, -1] < threshold)
