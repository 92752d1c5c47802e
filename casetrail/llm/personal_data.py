"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Patterns with checks find the regular forms. A character tagger (bidirectional LSTM with a CRF)
adds what they miss, such as phone numbers without a country code. It learns from labelled spans:
those that the patterns find in at most ``sample`` documents, partly rewritten into forms that
the patterns don't know.

The tagger reads overlapping windows around every digit and every ``@``, without which there is
none of the four kinds. Each character takes its tag from the window that it is most central in,
and the spans are then read off the whole text. A span is added if it has its kind's digits or
``@`` and touches no pattern's span.

NULL text is empty. Repeated rows are searched each on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.tables import id_and_text
from casetrail.llm.tagger import Tagger, codes

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 600
WIDTH, STEP = 96, 48
_host = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_name = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ip = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_card = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_trigger = re.compile(r"[0-9@]")
_no_digit = re.compile(r"[^0-9]+")
Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in characters, by start, then kind."""
    found, end = [], 0
    for m in _host.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in _name:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for m in _ip.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _card.finditer(text):
        if 12 <= len(digits := _no_digit.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _phone.finditer(text) if "+" in text else ():
        if 9 <= len(_no_digit.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _window_starts(text: str) -> list[int]:
    """Starts of the windows that hold a digit or @; each such character is in two of them."""
    return sorted({STEP * (m.start() // STEP - k) for m in _trigger.finditer(text) for k in (0, 1)})


def _windows(text: str, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([np.zeros(STEP, np.int64), codes(text), np.zeros(WIDTH, np.int64)])
    return np.stack([padded[s + STEP:s + STEP + WIDTH] for s in starts], axis=1)


def _tags(text: str, spans: list[Span]) -> np.ndarray:
    """0 outside, then a first and a further tag for each kind."""
    tags = np.zeros(len(text), np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


def labelled_windows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Training windows and tags; half of the phone numbers lose their country code."""
    random = np.random.default_rng(seed)
    xs, ys = [], []
    for text in texts:
        spans = pattern_spans(text)
        phones = [s for s in spans if s[0] == "phone" and re.match(r"\+[0-9]+ ", text[s[1]:s[2]])]
        if phones and random.random() < 0.5:
            _, start, _ = phones[0]
            cut = text.index(" ", start) + 1 - start
            text = text[:start] + text[start + cut:]
            spans = [(k, a - cut * (a > start), b - cut * (b > start)) for k, a, b in spans if k == "phone" or b <= start or a >= start + cut]
        if starts := _window_starts(text):
            tags = _tags(text, spans)
            padded = np.concatenate([np.zeros(STEP, np.int64), tags, np.zeros(WIDTH, np.int64)])
            xs.append(_windows(text, starts))
            ys.append(np.stack([padded[s + STEP:s + STEP + WIDTH] for s in starts], axis=1))
    return (np.concatenate(xs, axis=1), np.concatenate(ys, axis=1)) if xs else (np.zeros((WIDTH, 0), np.int64),) * 2


def train(docs: DataFrame, sample: int = SAMPLE, around: int = 2 * WIDTH) -> Tagger | None:
    """Fit the tagger on the first personal data, digit or @ of ``sample`` documents; None if there are none."""
    def crop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text in batch["text"].to_pylist():
                spans = pattern_spans(text)
                at = spans[0][1] if spans else m.start() if (m := _trigger.search(text)) else None
                if at is not None:
                    parts.append((not spans, text[max(0, at - around):at + around]))
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.bool_()), pa.array([p[1] for p in parts], pa.string())], ["bare", "text"])
    # one of each hash bucket, so that tasks pass on no more than ``sample`` rows in all
    rows = (id_and_text(docs).mapInArrow(crop, "bare boolean, text string")
            .groupBy(F.pmod(F.xxhash64("text"), F.lit(sample)).alias("bucket"))
            .agg(F.min(F.struct("bare", F.xxhash64("text", F.lit(1)).alias("order"), "text")).alias("r")).orderBy("bucket").collect())
    x, y = labelled_windows([r["r"]["text"] for r in rows])
    if not y.any():
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(x, y)
    return tagger


def _plausible(kind: str, start: int, end: int, whole: str) -> bool:
    if whole[max(0, start - 1):start].isalnum() or whole[end:end + 1].isalnum():
        return False
    text = whole[start:end]
    digits = len(_no_digit.sub("", text))
    return {"email": "@" in text[1:-1], "ip": digits >= 4 and text.count(".") == 3,
            "card": 12 <= digits <= 19 and _luhn(_no_digit.sub("", text)), "phone": 7 <= digits <= 15}[kind] and " " != text[0] and " " != text[-1]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text, all windows decoded together."""
    starts = [_window_starts(t) for t in texts]
    found: list[list[Span]] = [[] for _ in texts]
    if not any(starts):
        return found
    flat = np.concatenate([_windows(t, s) for t, s in zip(texts, starts) if s], axis=1)
    tags = np.concatenate([tagger.decode(flat[:, i:i + 4096]) for i in range(0, flat.shape[1], 4096)], axis=1)
    edge, at = (WIDTH - STEP) // 2, 0
    for k, own in enumerate(starts):
        whole: dict[int, int] = {}
        for j, start in enumerate(own):
            low = 0 if j == 0 or own[j - 1] != start - STEP else edge
            high = WIDTH if j + 1 == len(own) or own[j + 1] != start + STEP else WIDTH - edge
            whole.update((start + i, int(tags[i, at + j])) for i in np.flatnonzero(tags[low:high, at + j]) + low)
        at += len(own)
        begin = last = kind = None
        for place, tag in [*sorted(whole.items()), (-9, 0)]:
            if begin is not None and (place != last + 1 or tag % 2 or (tag - 1) // 2 != kind):
                found[k].append((KINDS[kind], begin, last + 1))
                begin = None
            if begin is None and tag:
                begin, kind = place, (tag - 1) // 2
            last = place
        found[k] = [s for s in found[k] if 0 <= s[1] and s[2] <= len(texts[k]) and _plausible(*s, texts[k])]
    return found


def personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, spans): all spans of each document (kind, start, end, by_pattern), by start, then kind."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, sample))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = batch["text"].to_pylist(), []
            more = tagged_spans(model.value, texts) if model.value else [[] for _ in texts]
            for text, added in zip(texts, more):
                base = pattern_spans(text)
                new = [s for s in added if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
                both = sorted([(*s, True) for s in base] + [(*s, False) for s in new], key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in both])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, span)], ["doc_id", "spans"])
    return id_and_text(docs).mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")
