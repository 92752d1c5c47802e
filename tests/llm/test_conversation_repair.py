"""Mended conversations against a search through all edits."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from casetrail.llm.conversation_repair import repair_conversations, repair_edits, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, step string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _brute_force(rows: str) -> tuple[int, str]:
    """The least (cost, audit) of all edits, tried one after the other."""
    @lru_cache(None)
    def best(at, last, inserted):
        found = [(0, "")] if at == len(rows) and last in ("", "a") else []
        new = NEXT[last][-1]
        steps = [(2, "I", at, new, inserted + 1)] if inserted < 3 else []
        if at < len(rows):
            role, fault = rows[at:at + 2]
            steps.append((3, "D", at + 2, last, 0))
            if fault not in "bd":
                extra = int(fault == "t")
                steps.append((2 + extra, "R", at + 2, new, 0))
                if role in NEXT[last]:
                    steps.append((extra, "K", at + 2, role, 0))
        for cost, letter, *place in steps:
            if rest := best(*place):
                found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=None)
    return best(0, "", 0)


@pytest.mark.parametrize("segment", [48, 1, 3])
def test_cheapest_edits_equal_brute_force(segment):
    rng = random.Random(segment)
    for _ in range(2000):
        rows = "".join(rng.choice("suuaaa-") + rng.choice("....tbd") for _ in range(rng.randrange(11)))
        assert repair_edits(rows, segment) == _brute_force(rows)


# made up: conversations with missing, doubled, empty, cut and mislabelled turns
CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(0, "user", "Hi."), (0, "user", "Hi."), (4, "assistant", "Cut of")],
    3: [(None, None, None), (1, "assistant", "So?"), (2, "tool", "Yes. \n")],
    4: [(5, "user", "")],
    None: [(0, "user", "A?"), (1, "user", "B.")],
}


def test_conversations_are_mended(spark):
    rows = [(c, *r, "x") for c, turns in CONVERSATIONS.items() for r in turns]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r.conv_id: tuple(r)[1:-1] for r in repair_report(edits).collect()}
    assert got == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 1, 0, 0, 2, 7, "DRR"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 1, 2, "KR"),
    }
    texts = {}
    for r in sorted(edits.collect(), key=lambda r: r.step):
        if r.role is not None:
            texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[2] == ["user:Hi.", "assistant:Cut of"] and texts[None] == ["user:A?", "assistant:B."]
    for r in repair_report(edits).collect():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(texts.get(r.conv_id, [])).encode()).hexdigest()


def test_long_conversations(spark):
    rng = random.Random(6)
    rows = [(k % 3, k, rng.choice(["user", "assistant"]), f"{k}{rng.choice('..,')}", "x") for k in range(3000)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).where("role is not null").orderBy("conv_id", "step").collect()
    for conv in range(3):
        assert re.fullmatch("(ua)+", "".join(r.role[0] for r in edits if r.conv_id == conv))
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
