"""Conversation repair: the cheapest edits equal those of a plain search, however a conversation is cut.

All turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from heapq import heappop, heappush

import pytest

from snapfold.llm import conversation_repair
from snapfold.llm.conversation_repair import repair_conversations, sum_up_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def slow_repair(rows):
    """Counts, cost, edits and digest of one conversation, by uniform-cost search."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, left = heappop(heap)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        role = {"u": "user", "a": "assistant"}[AFTER[last]]
        heappush(heap, (cost + 2, edits + "I", i, role[0], (*left, (role, ""))))
        if i < len(rows):
            (_, own, text), extra = rows[i], faults[i] == "truncated"
            heappush(heap, (cost + 3, edits + "D", i + 1, last, left))
            if faults[i] not in ("blank", "duplicate"):
                heappush(heap, (cost + 2 + extra, edits + "R", i + 1, role[0], (*left, (role, text))))
                if own[:1] == role[0] or (own[:1] == "s" and not last):
                    heappush(heap, (cost + extra, edits + "K", i + 1, own[:1], (*left, (own, text))))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest


def made_up(seed=4, longest=(0, 3, 9, 9, 60)):
    rng = random.Random(seed)
    texts = [None, "", " \n", "Yes.", "No!", "Why", "Well. \n", "É…"]
    conversations = {}
    for conv in [None, *range(60)]:
        rows = []
        for turn in range(1 + rng.randint(0, rng.choice(longest))):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice([*texts, *(f"{turn} is said." for _ in range(8))])
            rows += [(rng.choice([turn] * 9 + [None]), role, text)] * rng.choice([1] * 9 + [2])
        conversations[conv] = rows
    return conversations


@pytest.mark.parametrize("part_turns", [4096, 5])
def test_repair_matches_a_plain_search(spark, monkeypatch, part_turns):
    conversations = made_up()
    cut = conversation_repair._cut_into_parts

    def cut_short(batches):
        # tasks import the module anew, so the size is set where it is read
        conversation_repair.PART_TURNS = part_turns
        yield from cut(batches)

    monkeypatch.setattr(conversation_repair, "_cut_into_parts", cut_short)
    rows = [(c, *r) for c, of_c in conversations.items() for r in of_c]
    random.Random(1).shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in sum_up_conversations(repair_conversations(spark, spark.createDataFrame(rows, TURNS))).collect()}
    assert got == {c: slow_repair(of_c) for c, of_c in conversations.items()}


def test_one_conversation_across_all_tasks(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"{i} is said.") for i in range(20_000)]
    parts = repair_conversations(spark, spark.createDataFrame(rows, TURNS)).select("part", "turns").collect()
    assert len(parts) > 4 and max(len(p.turns) for p in parts) <= 4096
    said = [t.text for p in sorted(parts, key=lambda p: p.part) for t in p.turns]
    assert said == [r[3] for r in rows]


def test_empty_table(spark):
    assert sum_up_conversations(repair_conversations(spark, spark.createDataFrame([], TURNS))).count() == 0
