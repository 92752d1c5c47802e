"""Token ids of many texts with a ``tokenizers`` file.

Words repeat, so each worker remembers the ids of the words it has met and gives only new ones
to the tokenizer. Texts are cut in front of blanks that precede a visible character. Byte-level
tokenizers with the usual split pattern, and tokenizers that drop white space, never have a
token across such a place, so the ids are those of the whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np

MAX_WORDS = 500_000
GROUP = 100  # texts whose words are held at once
_inner = re.compile(r" (?=\S)")
_odd = re.compile(r" (?:\s|$)")


class Encoder:
    """ids(text) of a tokenizer file as bytes of little-endian unsigned integers of ``width`` bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.tokenizer = Tokenizer.from_file(path)
        if isinstance(self.tokenizer.model, BPE):
            self.tokenizer.model._resize_cache(0)  # a word is given to it only once, so remembering it costs time
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")  # found by the tokenizer before it splits words
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        size = max(vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.width = self.dtype.itemsize
        # where white space is dropped and a digit is a token of its own, digits can stand between
        # words, so that many are encoded in one call
        zero = self._encode([" 0 00"])[0]
        self.zero = zero[0] if len(zero) == 3 and len(set(zero)) == 1 else None
        # the same goes where the first token of a word shows its blank
        self.starts = np.zeros(size, bool)
        self.starts[[i for t, i in vocabulary.items() if t[0] == "Ġ"]] = True
        self.joined = self.zero is None and bool(self.starts.any())
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of each word with a blank before it."""
        if self.zero is not None:
            plain = [w for w in new if "0" not in w]
            for k in range(0, len(plain), 1000):
                part = plain[k:k + 1000]
                ids = self._encode([" 0 ".join(part)])[0]
                cuts = [-self.width, *(np.flatnonzero(ids == self.zero) * self.width).tolist(), ids.nbytes]
                if len(cuts) == len(part) + 1:
                    raw = ids.tobytes()
                    self.known.update(zip(part, [raw[a + self.width:b] for a, b in zip(cuts, cuts[1:])]))
            new = [w for w in new if w not in self.known]
        if self.joined:
            for k in range(0, len(new), 1000):
                part = new[k:k + 1000]
                ids = self._encode([" " + " ".join(part)])[0]
                cuts = [*(np.flatnonzero(self.starts[ids]) * self.width).tolist(), ids.nbytes]
                if len(cuts) == len(part) + 1:
                    raw = ids.tobytes()
                    self.known.update(zip(part, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))
                else:
                    self.known.update(zip(part, [x.tobytes() for x in self._encode([" " + w for w in part])]))
        else:
            self.known.update(zip(new, [x.tobytes() for x in self._encode([" " + w for w in new])]))

    def encode(self, texts: list[str]) -> list[bytes]:
        return [ids for k in range(0, len(texts), GROUP) for ids in self._encode_group(texts[k:k + GROUP])]

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        whole = [k for k, t in enumerate(texts) if self.special.search(t)]
        if whole:
            texts = list(texts)
            found = self._encode([texts[k] for k in whole])
            for k in whole:
                texts[k] = ""
            out = self._by_words(texts)
            for k, ids in zip(whole, found):
                out[k] = ids.tobytes()
            return out
        return self._by_words(texts)

    def _by_words(self, texts: list[str]) -> list[bytes]:
        if self.zero is not None:  # white space never matters
            cut = [["", *t.replace("\n", " ").split(" ")] for t in texts]
        else:
            cut = [_inner.split(t) if _odd.search(t) else t.split(" ") for t in texts]
        seen = set().union(*(c[1:] for c in cut))
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        self._learn([w for w in seen if w not in self.known])
        get = self.known.__getitem__
        first = [x.tobytes() for x in self._encode([c[0] for c in cut])] if self.zero is None else [b""] * len(cut)
        return [f + b"".join(map(get, c[1:])) for f, c in zip(first, cut)]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
