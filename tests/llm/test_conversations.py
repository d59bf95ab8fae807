"""Conversation repair against a shortest-path search over single edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from batchworks.llm import conversations
from batchworks.llm.conversations import conversation_repairs, ordered_messages, re_pair, repaired_messages, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, chunk string, copies string"


def searched(rows):
    """Counts of faults, cost, edits and the repaired lines of one conversation."""
    seen, faults = set(), []
    for role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            break
        fitting = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, edits + "I", at, fitting))
        if at < len(rows):
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last))
            if faults[at] in ("", "truncated"):
                extra, role = int(faults[at] == "truncated"), rows[at][0][:1]
                heapq.heappush(waiting, (cost + 2 + extra, edits + "R", at + 1, fitting))
                if role == fitting or (role == "s" and last == ""):
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, role))
    lines, row = [], iter(rows)
    left = len(edits) - edits.count("D")
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(row)
        if edit != "D":
            left -= 1
            lines.append(f"{role if edit == 'K' else 'user' if left % 2 else 'assistant'}:{text}")
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, edits, lines


def made_up(rng):
    """Made-up conversations with odd rows: nulls, repeats, unknown roles."""
    said = ["yes.", "no!", "why", " \n", "", "é. ", None, "long " * 9000 + "."]
    for conv_id in range(150):
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant", "system", "tool", "", None]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = rng.choice(said) if rng.random() < 0.4 else f"line {rng.randrange(50)}."
            for _ in range(rng.choice([1, 1, 1, 1, 1, 3])):
                yield conv_id, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2]), role, text, "x", "y"


def test_repairs_equal_a_search(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK_TURNS", 3)
    rows = list(made_up(random.Random(2)))
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost.", "x", "y")], SCHEMA)
    messages = ordered_messages(turns)
    repairs = conversation_repairs(messages)
    got = {r["conv_id"]: r for r in repairs.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in transcript_digests(repaired_messages(messages, repairs)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv_id, found in got.items():
        own = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id))
        counts, cost, edits, lines = searched([r[2:] for r in own])
        assert ([found["blank"], found["duplicate"], found["truncated"]], found["cost"], found["audit"]) == (counts, cost, edits)
        known = {r[1] for r in own if r[0]}
        assert found["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(own, own[1:], strict=False)]
        assert found["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert digests.get(conv_id) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    assert conversation_repairs(ordered_messages(turns.limit(0))).count() == 0


def test_grammar_spells_the_texts():
    texts = ["", "a", "aaaaa", "abababab", "abcabc" * 20, "aab"]
    symbols, rules, letters = re_pair(texts)

    def spell(symbol):
        return letters[symbol] if symbol < len(letters) else "".join(map(spell, rules[symbol - len(letters)]))

    assert ["".join(map(spell, s)) for s in symbols] == texts
    assert sum(map(len, symbols)) < sum(map(len, texts)) / 4
