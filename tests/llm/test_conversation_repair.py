"""Repairs of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from ledgerlens.llm import conversation_repair as repair

WHOLE, BEGUN = re.compile(r"(s?(ua)+)?$"), re.compile(r"s?(ua)*u?$")


def best_edits(turns: str) -> tuple[int, str]:
    """Cheapest cost and, among its edits, the first in ASCII order, by trying the cheapest first."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        if 2 * at == len(turns) and WHOLE.match(roles):
            return cost, edits
        ways = [(3, "I", at, roles + r) for r in "ua"]
        if 2 * at < len(turns):
            role, fault = turns[2 * at], turns[2 * at + 1]
            ways.append((4, "D", at + 1, roles))
            if fault in "t-":
                more = 3 if fault == "t" else 0
                ways += [(more, "K", at + 1, roles + role), *((3 + more, "R", at + 1, roles + r) for r in "ua")]
        for more, kind, to, after in ways:
            if BEGUN.match(after):
                heapq.heappush(queue, (cost + more, edits + kind, to, after))


def test_edits_are_the_cheapest_and_first():
    made = random.Random(2)
    for _ in range(3000):
        turns = "".join(made.choice("suauaua?") + made.choice("bdt---") for _ in range(made.randint(0, 14)))
        assert repair.cheapest_edits(turns) == best_edits(turns)


def test_long_conversations_are_repaired():
    made = random.Random(3)
    turns = "".join(made.choice(["u", "ua"[i % 2]]) + made.choice("bdt-----") for i in range(600))
    assert repair.cheapest_edits(turns) == best_edits(turns)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", 0),
        (1, 1, "user", "Hello there.", 0),
        (1, 1, "user", "Hello there.", 0),
        (1, 4, "assistant", "Hi! What can I", 0),
        (1, 5, "user", "\t\n", 0),
        (2, None, None, "First?", 0),
        (2, 7, "assistant", None, 0),
        (None, 1, "user", "Alone.", 0),
        (3, 2, "user", "", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number int")
    repairs, turns = repair.repair_conversations(table)
    found = {r["conv_id"]: (*r[1:7], "".join(e["kind"] for e in r["edits"])) for r in repairs.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found == {1: (2, 1, 1, 1, 1, 11, "KKDKD"), 2: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "KI"), 3: (0, 1, 0, 0, 0, 4, "D")}
    texts: dict = {}
    for r in turns.orderBy("number").collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts == {1: ["system:Be kind.", "user:Hello there.", "assistant:Hi! What can I"], None: ["user:Alone.", "assistant:"]}
    digests = {r["conv_id"]: r["sha256"] for r in repair.digest(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    assert all(df.count() == 0 for df in repair.repair_conversations(table.limit(0)))
