"""Conversation repair against a search over all edits, with conversations cut into many chunks."""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict

import numpy as np
import pytest

from jobsieve.llm import conversations

SPACE = " \t\n\r\x0b\x0c"


def cheapest(turns):
    """The cheapest edits, and of these the first in ASCII order, by a search ordered by (cost, edits)."""
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, edits, at, last, out = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        due = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]
        heapq.heappush(waiting, (cost + 5, edits + "I", at, due, (*out, f"{name}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                heapq.heappush(waiting, (cost + 1 + more, edits + "R", at + 1, due, (*out, f"{name}:{text}")))
                if role[:1] == due or (role[:1] == "s" and last == ""):
                    heapq.heappush(waiting, (cost + more, edits + "K", at + 1, role[:1], (*out, f"{role}:{text}")))


def expected(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in found.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        seen, marked, counts = set(), [], defaultdict(int)
        for _, role, text in turns:
            end = text.rstrip(SPACE)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
            seen.add((role, text))
            counts[fault] += 1
            marked.append((role, text, fault))
        cost, edits, left = cheapest(marked)
        known = [t for t, _, _ in turns if t is not None]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        initials = [r[:1] for r, _, _ in marked]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        out[conv] = (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits, hashlib.sha256("\n".join(left).encode()).hexdigest())
    return out


@pytest.mark.parametrize("chunk_turns", [3, 10_000])
def test_repair_against_a_search_over_all_edits(spark, monkeypatch, chunk_turns):
    monkeypatch.setattr(conversations, "CHUNK_TURNS", chunk_turns)
    random = np.random.default_rng(6)
    # Made-up chat turns.
    texts = ["Hello.", "Yes!", "cut off", "No?", " ", "", "Sure. ", "é…"]
    rows = []
    for conv in range(60):
        roles = ["user", "assistant", "system", "tool", ""] if conv % 4 == 0 else ["user", "assistant"]
        for turn in range(int(random.integers(1, 14))):
            role = ("user", "assistant")[turn % 2] if random.random() < 0.7 else str(random.choice(roles))
            text = f"{turn} {random.choice(texts)}" if random.random() < 0.8 else str(random.choice(texts))
            if random.random() < 0.9:
                rows.append((conv, turn, role, text))
    # Long ones: all of the user, all truncated, in proper order, and the same text over and over.
    rows += [(100, i, "user", f"{i}.") for i in range(200)] + [(101, i, ("user", "assistant")[i % 2], f"{i}") for i in range(101)]
    rows += [(102, i, ("user", "assistant")[i % 2], f"{i}!") for i in range(151)] + [(103, 7, "assistant", "Same.")] * 90
    rows += [(None, 1, "system", "Null."), (None, 2, None, "a."), (104, None, "user", None), (105, None, "system", "Only."), (106, 3, "system", "A.")]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, chunk int, state string")
    repaired = conversations.repair_conversations(turns)
    found = conversations.repair_report(repaired).collect()
    want = expected(rows)
    assert len(found) == len(want)
    for row in found:
        assert tuple(row)[1:] == want[row["conv_id"]], row["conv_id"]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert conversations.repair_report(conversations.repair_conversations(turns)).count() == 0
