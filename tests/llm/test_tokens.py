"""Token ids, counts, files and packing against plain versions."""

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from casetrail.llm.encoding import Encoder, default_tokenizer
from casetrail.llm.packing import BUNDLE, plan, sequences
from casetrail.llm.queries import packed_sequences
from casetrail.llm.token_counts import SPACE, TokenCounter, read_pieces
from casetrail.llm.token_files import read_token_files, write_token_files
from corpus_pipeline import pack_sequences

# made up: white space of all kinds, control characters, combining marks, a special token's string
TEXTS = ["", " ", "  a  b \n c\n\n d ", "a\tb 100 0 00 x0", "É é́ ß x \x1c y", "x " * 5, "<|endoftext|> hi", "don't 12,5 ab.c",
         " ́a İstanbul x", "word\nNext 0word", "z" * 5000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_texts(name):
    code, plain = Encoder(default_tokenizer(name)), Tokenizer.from_file(default_tokenizer(name))
    for _ in range(2):  # the second time from memory
        got = [np.frombuffer(x, code.dtype).tolist() for x in code.encode(TEXTS)]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_holds_the_words_of_few_texts(name):
    code, texts = Encoder(default_tokenizer(name)), ["some words " * 250] * 2000
    code.encode(texts[:1])
    tracemalloc.start()
    size = sum(map(len, code.encode(texts)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < size + 10_000_000  # the words of all texts take over 50 MB


def test_token_counts_match_a_unigram_model():
    pieces = read_pieces(default_tokenizer("piece_bpe_32k.model"))
    counter = TokenCounter(pieces)
    model = Tokenizer(models.Unigram([("<unk>", -99.0), *pieces.items()], 0, False))
    words = "the then there thereafter tokenization Straße a unbelievably internationalisation xylophone the".split()
    assert counter([" ".join(words)]) == [(len(words), sum(len(model.encode(SPACE + w).ids) for w in words))]
    assert counter(["", " \n", "\U0001F9FF"]) == [(0, 0), (0, 0), (1, 5)]


def test_token_files_round_trip(spark, tmp_path):
    path = default_tokenizer("word_bpe_49k.json")
    rows = [(i * 7 % 11, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (99, None), (99, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), str(tmp_path), path, 2)
    got = sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect()), key=lambda r: r[1])
    code, start = Tokenizer.from_file(path), 0
    for (doc_id, text), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0])), got, strict=True):
        ids = [*code.encode(text or "", add_special_tokens=False).ids, 2]
        assert row == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sum(os.path.getsize(tmp_path / f) for f in os.listdir(tmp_path) if f.endswith(".ids")) == 2 * start


@pytest.mark.parametrize("bundle", [BUNDLE, 2000])
def test_packing_is_gapless_and_whole(spark, bundle):
    rows = [(i, "ab cd " * (i * 13 % 90)) for i in range(120)] + [(500, None), (501, "x y " * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = default_tokenizer("byte_bpe_50k.json")
    texts, packed = {}, sequences(docs, path, 2, tokens=128, bundle=bundle).collect()
    for r in packed:
        at = 0
        for p in r.pieces:
            assert p.offset == at
            at += p.length
            texts.setdefault(p.doc_id, []).append((p.start, r.ids[p.offset:at]))
        assert at == len(r.ids) <= 128
    assert len({r.sequence_id for r in packed}) == len(packed)
    code = Tokenizer.from_file(path)
    for doc_id, text in rows:
        assert sum((ids for _, ids in sorted(texts[doc_id])), []) == [*code.encode(text or "", add_special_tokens=False).ids, 2]
    assert len(packed) <= -(-sum(len(r.ids) for r in packed) // 128) + (2 if bundle > 2000 else 8)


def test_packed_sequences_hold_every_text(spark, tmp_path):
    rows = [(i, "ab cd " * (i * 13 % 90)) for i in range(60)] + [(500, None), (501, "x y " * 900), (None, "no id"), (777, "ab"), (777, "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    packed = pack_sequences(spark, docs, "").collect()
    found = {}
    for r in packed:
        assert len(r.ids) == sum(p.length for p in r.pieces) <= 1024
        for p in r.pieces:
            found.setdefault(p.doc_id, []).append((p.start, r.ids[p.offset:p.offset + p.length]))
    code = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    expected = {}
    for doc_id, text in rows:
        expected.setdefault(doc_id, []).extend([*code.encode(text or "", add_special_tokens=False).ids, 2])
    assert {k: sum((ids for _, ids in sorted(v)), []) for k, v in found.items()} == expected

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digest = packed_sequences(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.start, r.ids_crc32) for r in digest) == sorted(
        (str(k), start, zlib.crc32(np.array(ids, "<u4").tobytes())) for k, v in found.items() for start, ids in v)


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_plan_keeps_every_capacity(by):
    counts, capacity = {60: 7, 50: 9, 30: 20, 9: 100, 1: 50}, (100, 4, 5000)
    bins, placed = {}, {}
    for length, number, sequence, pieces, _ in plan(counts, capacity, by=by).tolist():
        assert number == placed.get(length, 0)
        placed[length] = number + pieces
        for k in range(pieces):
            bins.setdefault(sequence + k, []).append(length)
    assert placed == counts
    assert all(sum(b) <= 100 and len(b) <= 4 and sum(x * x for x in b) <= 5000 for b in bins.values())
    with pytest.raises(ValueError):
        plan({101: 1}, capacity)
