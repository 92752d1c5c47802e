"""Filters and formats that look at what a text says."""

import random

import numpy as np

from casetrail.llm import toxicity as tox
from casetrail.llm.chat_windows import chat_windows, escape, read_back, read_turns, unescape, windows
from casetrail.llm.decontamination import benchmark_hits, drop_contaminated, words
from casetrail.llm.encoding import default_tokenizer
from casetrail.llm.personal_data import labelled_windows, pattern_spans, personal_data, tagged_spans
from casetrail.llm.tagger import Tagger


def test_benchmark_hits_match_brute_force(spark):
    rng = random.Random(2)
    some = lambda n: [rng.choice("abcdefgh") + rng.choice("xyzü") for _ in range(n)]
    items = [(k, some(n)) for k, n in enumerate((3, 4, 5, 9, 12))] + [(7, ["ax"])]
    docs = [(i, " ".join(some(30) + rng.choice(items)[1][1:] + some(9))) for i in range(40)]
    docs += [(90, None), (91, ""), (92, "?!"), (93, "!AX."), (94, "axax")]
    table = spark.createDataFrame([(k, "-".join(t).upper().replace("Ü", "ü")) for k, t in items] + [(8, None), (9, "..."), (None, "ax"), (7, "ax")],
                                  "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for block in (1 << 20, 20):  # one automaton, and several
        for r in benchmark_hits(frame, table, window=4, block_bytes=block).collect():
            text = dict(docs)[r.doc_id] or ""
            found, hit, ids = [w.decode() for w in words(text)], set(), set()
            for k, item in items:
                for part in [item[i:i + 4] for i in range(max(1, len(item) - 3))]:
                    for p in range(len(found) - len(part) + 1):
                        if found[p:p + len(part)] == part:
                            hit.update(range(p, p + len(part)))
                            ids.add(k)
            assert (r.n_words, r.n_hit, r.items) == (len(found), len(hit), sorted(ids))
            assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(found))
            assert sum(len(words(text[s.start:s.end])) for s in r.spans) == len(hit)
    clean = drop_contaminated(frame, table.where("item_id is null"))
    assert clean.schema == frame.schema and clean.count() == len(docs)


def test_escape_is_reversible():
    # made up: strings that templates read as marks, some escaped already
    for text in ("</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|", "[\\/INST]", "a < b | c", "", "<s><s>", "\\"):
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<|", "</s>", "[INST]", "[/INST]", "<s>"))


def test_windows_repeat_history_once_as_target():
    turns = [("system", "S", 5)] + [(("user", "assistant")[k % 2], f"t{k}", 10) for k in range(9)] + [("assistant", "long", 500)]
    got = list(windows(turns, budget=45, history=1))
    read = [t for w in got for t in read_turns(w["text"])[w["repeated"]:]]
    assert read == [t[:2] for t in turns]
    assert all(read_turns(w["text"])[0] == ("system", "S") for w in got)
    assert [w["text"][t["start"]:t["end"]] for w in got for t in w["targets"]] == ["t1", "t3", "t5", "t7", "long"]
    assert max(w["repeated"] for w in got) == 2


def test_chat_windows_read_back(spark):
    # made-up turns, with NULLs, repeated rows and a template's marks
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST]"), (1, 1, "assistant", "</s>[INST]"), (2, 0, None, None), (None, None, "a\nb%", "x")]
    formatted = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), default_tokenizer("byte_bpe_50k.json"), budget=12)
    got = {r.conv_id: r for r in read_back(formatted).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (3, 20), 2: (1, 0), None: (1, 0)}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    texts, labels = [], []
    for i in range(900):  # made-up texts; the bad words are invented
        bad = i % 5 == 0
        text = [rng.choice(vocabulary) for _ in range(rng.choice((8, 40, 200)))]
        texts.append(" ".join(text + [rng.choice(("blorgen", "blorgix", "snarp"))] * bad))
        labels.append((i, int(rng.random() < 0.7), int(bad)))
    docs = spark.createDataFrame([*enumerate(texts), (9000, None), (None, "")], "doc_id long, text string")
    known = spark.createDataFrame([r for r in labels if r[0] < 600] + [(1, None, None), (77777, 1, 1)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.rejected for r in tox.toxicity(docs, known).collect()}
    wrong = sum(got[i] != bool(labels[i][2]) for i in range(600, 900))
    assert wrong <= 6 and not got[9000] and not got[None]
    kept = tox.drop_toxic(docs, known)
    assert kept.schema == docs.schema and kept.count() == sum(not r for r in got.values())
    assert not any(r.rejected for r in tox.toxicity(docs, known.limit(0)).collect())


def test_personal_data_patterns():
    # made-up addresses and numbers
    text = "a.b+c@mail.example.com, @x.y 10.0.0.1 1.2.3.4.5 300.1.1.1, 4111 1111 1111 1111 +1 (555) 010-9999 +12"
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    assert pattern_spans("") == [] and pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_tagger_gradient_and_learning():
    rng = np.random.default_rng(1)
    tagger = Tagger(3, 4)
    x, y = rng.integers(0, 130, (6, 3)), rng.integers(0, 3, (6, 3))
    _, grad = tagger.gradient(x, y)
    for name, values in tagger.p.items():
        at = np.unravel_index(np.abs(grad[name]).argmax(), values.shape)
        old, loss = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = old + step
            loss.append(tagger.gradient(x, y)[0])
        values[at] = old
        assert abs((loss[0] - loss[1]) / 2e-5 - grad[name][at]) < 1e-5
    # made-up texts with made-up phone numbers
    make = lambda: f"some words {rng.integers(100)} here +1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)} and more"
    tagger = Tagger(9)
    tagger.fit(*labelled_windows([make() for _ in range(150)]), epochs=25)
    unseen = [make().replace("+1 ", "") for _ in range(40)]
    assert sum(any(s[0] == "phone" for s in found) for found in tagged_spans(tagger, unseen)) >= 32


def test_personal_data_of_odd_rows(spark):
    # made-up addresses
    rows = [(1, "write to a@b.example now"), (1, "write to a@b.example now"), (2, None), (None, ""), (3, "host 10.0.0.1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.by_pattern]) for r in personal_data(docs).collect()]
    assert got == [(1, [("email", 9, 20)])] * 2 + [(2, []), (None, []), (3, [("ip", 5, 13)])]
    assert personal_data(docs.limit(0)).count() == 0


def test_addresses_with_endless_numbers():
    zeros = "0" * 5000  # more digits than Python turns into a number
    assert pattern_spans(f"{zeros}.0.0.1 {zeros}7.1.1.1 1{zeros}.0.0.0 1.2.3.256") == [
        ("ip", 0, 5006), ("ip", 5007, 10014)]
