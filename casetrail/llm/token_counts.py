"""Token counts under a unigram language model, computed once per shared prefix.

Words repeat and share beginnings. A worker walks the distinct new words of a batch in sorted
order, which is a walk through their trie: the best score and token count up to each letter stay
on a stack, so a prefix that many words share is scored once. The count at each word's end is
remembered for later batches.

The pieces come from a SentencePiece file, most frequent first. Their probability falls with
their rank as in Zipf's law. A character outside the vocabulary costs a token for each UTF-8
byte. White space only separates words. NULL text is empty and has no tokens; repeated rows are
counted each on their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from casetrail.llm.tables import id_and_text

MAX_WORDS = 1_000_000
SPACE = "▁"
BYTE_SCORE = -20.0  # of each byte of an unknown character; below any piece


def read_pieces(path: str) -> dict[str, float]:
    """Log probability of each ordinary piece of a SentencePiece file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    usual.sort(key=model.get_score, reverse=True)
    whole = math.log(sum(1 / (rank + 2) for rank in range(len(usual))))
    return {model.id_to_piece(i): -math.log(rank + 2) - whole for rank, i in enumerate(usual)}


class TokenCounter:
    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.longest = pieces, max(map(len, pieces), default=1)
        self.ends: dict[str, int] = {}

    def learn(self, words: list[str]) -> None:
        """Walk the trie of sorted words and note the token count at each word's end."""
        score, count = [0.0], [0]
        last, get, longest = "", self.pieces.get, self.longest
        for word in words:
            marked = SPACE + word
            shared, most = 0, min(len(last), len(marked))
            while shared < most and last[shared] == marked[shared]:
                shared += 1
            del score[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                n_bytes = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                best, tokens = score[end - 1] + BYTE_SCORE * n_bytes, count[end - 1] + n_bytes
                for begin in range(max(0, end - longest), end):
                    p = get(marked[begin:end])
                    if p is not None and (p := p + score[begin]) >= best and (p > best or count[begin] < tokens):
                        best, tokens = p, count[begin] + 1
                score.append(best)
                count.append(tokens)
            self.ends[word], last = count[-1], marked

    def __call__(self, texts: list[str]) -> list[tuple[int, int]]:
        """(words, tokens) of each text."""
        if len(self.ends) > MAX_WORDS:
            self.ends.clear()
        cut = [t.split() for t in texts]
        self.learn(sorted(w for w in set().union(*cut) if w not in self.ends))
        return [(len(c), sum(map(self.ends.__getitem__, c))) for c in cut]


_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, pieces_file: str) -> DataFrame:
    """Per document: doc_id, n_words and n_tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(pieces_file) or _counters.setdefault(pieces_file, TokenCounter(read_pieces(pieces_file)))
        for batch in batches:
            found = counter(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([f[k] for f in found], pa.int64()) for k in (0, 1))], ["doc_id", "n_words", "n_tokens"])
    return id_and_text(docs).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
