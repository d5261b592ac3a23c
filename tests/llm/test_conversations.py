"""Conversation repair against a search over all states. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from moodstream.llm.conversations import LETTERS, cheapest_plan, conversation_digests, repair_conversations

ROLE = {"s": "system", "u": "user", "a": "assistant"}


def search(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and repaired roles by Dijkstra's algorithm over (cost, audit); turns are (role initial, fault)."""
    queue, seen = [(0, "", 0, "", "")], set()
    while queue:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, out
        if (at, last) in seen:
            continue
        seen.add((at, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for r in follows.replace("s", ""):
            heapq.heappush(queue, (cost + 5, audit + "I", at, r, out + r))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, out))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                if role in follows:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role, out + role))
                for r in follows.replace("s", ""):
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, r, out + r))


def by_hand(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda y: (y[0] is not None, y[0] or 0))
    seen, turns = set(), []
    for _, role, text in rows:
        end = re.search(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z", text)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit, out = search(turns)
    kept = iter([x for x, edit in zip(rows, audit.replace("I", ""), strict=True) if edit != "D"])
    edits = [e for e in audit if e != "D"]
    lines = [f"{ROLE[r]}:{'' if e == 'I' else next(kept)[2]}" for r, e in zip(out, edits, strict=True)]
    known = {t for t, *_ in rows if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    faults = [sum(f == name for _, f in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return gaps, *faults, illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def test_plans_equal_a_search_over_all_states():
    r = random.Random(4)
    for _ in range(400):
        turns = "".join(r.choices(LETTERS, [2, 1, 1, 1, 6, 2, 1, 1, 6, 2, 1, 1, 1, 1, 1, 1], k=r.randint(0, 9)))
        faults = ("", "truncated", "duplicate", "blank")
        cost, audit, _ = search([("sua?"[LETTERS.index(x) // 4], faults[LETTERS.index(x) % 4]) for x in turns])
        plan, found = cheapest_plan(turns)
        assert (found, plan.translate(str.maketrans("UAua", "RRII"))) == (cost, audit)


def test_a_long_conversation_is_planned_in_one_go():
    plan, cost = cheapest_plan("EI" * 50_000 + "E")
    assert cost == 2 and len(plan) == 100_001


def test_repairs_equal_a_plain_version(spark):
    r = random.Random(6)
    texts = ["Hello.", "What is it?", "No end", "Well done!  \n", " ", "", None, "x.\x1c", "Ça va."]
    talks = {}
    for k in range(60):
        turn, rows = 0, []
        for _ in range(r.randint(1, 9)):
            turn += r.choice((1, 1, 1, 2, 4))
            rows.append((None if not rows and r.random() < 0.2 else turn, r.choice(["user", "assistant", "assistant", "user", "system", "tool", None]), r.choice(texts)))
        talks[k if k else None] = rows + rows[-1:] * r.choice((0, 0, 2))
    table = spark.createDataFrame([(k, *row, "kept") for k, rows in talks.items() for row in rows], "conv_id long, turn long, role string, text string, key string")
    report, repaired = repair_conversations(table)
    digests = {x["conv_id"]: x["sha256"] for x in conversation_digests(repaired).collect()}
    found = {x["conv_id"]: (*x[1:], digests.get(x["conv_id"], sha256(b"").hexdigest())) for x in report.collect()}
    assert found == {k: by_hand(rows) for k, rows in talks.items()}


def test_an_empty_table(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    report, repaired = repair_conversations(none)
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
