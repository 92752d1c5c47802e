"""Chat training texts: conversations as windows of whole turns within a token budget.

The turns of a conversation are cut where their running token count would exceed the budget.
Every window begins with the conversation's system turn, if it has one, and repeats a limited
number of the turns before it; what is repeated is marked, and only an assistant text's first
appearance is a training target. A single turn larger than the budget is a window of its own.

A turn is written ``<|turn|>role``, a line break, its text and ``<|end|>``. Strings in a text or
role that this or other common templates read as marks get a backslash after their first
character, one more if they have some already, so they can't be taken for marks and come back
unchanged.

NULL roles and texts count as empty; turns are ordered by turn number, then role and text;
repeated rows are turns of their own. Turns are read one after another, so a conversation may
be longer than a worker's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casetrail.llm.encoding import encoder
from casetrail.llm.tables import BATCH_ROWS, id_and_text

TOKENS = 2048
HISTORY = 2
BEGIN, END = "<|turn|>", "<|end|>"
_MARKS = r"\||/?s>|/?INST\]|/?SYS>"
_plain = re.compile(rf"([<\[])(\\*)(?={_MARKS})")
_escaped = re.compile(rf"([<\[])\\(\\*)(?={_MARKS})")
_turn = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return _plain.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _window(turns: list[tuple[str, str]], repeated: int) -> dict:
    text, targets = "", []
    for k, (role, said) in enumerate(turns):
        text += f"{BEGIN}{_role(role)}\n"
        start, text = len(text), text + escape(said)
        if role == "assistant" and k >= repeated:
            targets.append({"start": start, "end": len(text)})
        text += END
    return {"text": text, "repeated": repeated, "targets": targets}


def windows(turns: Iterable[tuple[str, str, int]], budget: int = TOKENS, history: int = HISTORY) -> Iterator[dict]:
    """Windows of one conversation's (role, text, tokens) turns: text, repeated turns, target spans."""
    system: list = []
    past: list = []  # the turns that the next window may repeat
    new: list = []
    used = total = 0
    for turn in turns:
        if not total and not new and turn[0] == "system":
            system = [turn]
        size = sum(t[2] for t in system)
        if new and used + turn[2] > budget:
            yield _window([t[:2] for t in past + new], len(past))
            recent = [t for t in (past + new)[len(system):]][-history:] if history else []
            while recent and size + sum(t[2] for t in recent) + turn[2] > budget:
                recent.pop(0)
            past = system + recent
            used, new = sum(t[2] for t in past), []
        new.append(turn)
        used, total = used + turn[2], total + 1
    if new:
        yield _window([t[:2] for t in past + new], len(past))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a window."""
    return [(unescape(r).replace("%0A", "\n").replace("%25", "%"), unescape(t)) for r, t in _turn.findall(text)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


_WINDOW = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int64()),
                     ("targets", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def chat_windows(conversations: DataFrame, tokenizer: str, budget: int = TOKENS, history: int = HISTORY) -> DataFrame:
    """(conv_id, window, text, repeated, targets): the training texts of all conversations.

    ``repeated`` is the number of turns at the start that earlier windows have as well, ``targets``
    the character spans of ``text`` under the loss mask.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    id_and_text(turns.select(F.col("conv_id").alias("doc_id"), "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        for batch in batches:
            sizes = [len(x) // code.width + 8 for x in code.encode(batch["text"].to_pylist())]  # and its marks
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], [*batch.schema.names, "tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import groupby

        ready = []
        for conv_id, rows in groupby(_runs(batches), key=lambda r: r[0]):
            for k, window in enumerate(windows(((r[2], r[3], r[4]) for r in rows), budget, history)):
                ready.append({"conv_id": conv_id, "window": k, **window})
                if len(ready) == BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(ready, _WINDOW)
                    ready = []
        yield pa.RecordBatch.from_pylist(ready, _WINDOW)
    return (turns.mapInArrow(count, StructType([*turns.schema, StructField("tokens", LongType())])).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(cut, "conv_id long, window long, text string, repeated long, targets array<struct<start:long,end:long>>"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, from its training texts: n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        from itertools import groupby

        rows = []
        for conv_id, parts in groupby(_runs(batches), key=lambda r: r[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, _, text, repeated, targets in parts:
                for role, said in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    n_turns += 1
                for t in targets:
                    target = unescape(text[t["start"]:t["end"]])
                    loss.update(target.encode("utf-8", "surrogatepass"))
                    loss_chars += len(target)
                chars += len(text)
            rows.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(rows) == BATCH_ROWS:
                yield batch(rows)
                rows = []
        yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                          ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
