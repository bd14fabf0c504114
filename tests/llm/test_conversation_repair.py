"""Repairs of conversations against a search over all edits.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from itemsight.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, n long, fault int"
SPACE = " \t\n\x0b\f\r"


def faults_of(rows: list[tuple]) -> list[str]:
    found, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        found.append(fault)
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple], faults: list[str]) -> tuple[int, str, str]:
    """Dijkstra's search by (cost, letters) over whole edit sequences."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, shape, lines = heapq.heappop(heap)
        last = shape[-1:]
        if (i, last) in done:
            continue
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        done.add((i, last))
        following = []
        for role in ("user", "assistant"):
            following.append((5, "I", i, role, ""))
        if i < len(rows):
            _, role, text = rows[i]
            following.append((2, "D", i + 1, None, None))
            if faults[i] in ("", "truncated"):
                extra = 5 if faults[i] else 0
                following.append((extra, "K", i + 1, role, text))
                following += [(extra + 1, "R", i + 1, other, text) for other in ("user", "assistant")]
        for price, letter, j, role, text in following:
            longer = shape if role is None else shape + role[:1]
            if role is None or re.fullmatch("s?(ua)*u?", longer) and longer != shape:
                heapq.heappush(heap, (cost + price, letters + letter, j, longer, lines if role is None else (*lines, f"{role}:{text}")))
    raise AssertionError


def expected(table: list[tuple]) -> set[tuple]:
    conversations, reports = defaultdict(list), set()
    for conv_id, turn, role, text, *_ in table:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
        turns, faults = [turn for turn, _, _ in rows if turn is not None], faults_of(rows)
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        counts = (faults.count(fault) for fault in ("blank", "duplicate", "truncated"))
        reports.add((conv_id, gaps, *counts, illegal, *cheapest(rows, faults)))
    return reports


def conversations(seed: int, n: int, turns: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id in range(n):
        for turn in range(rng.randint(1, turns)):
            role = rng.choice(["user", "assistant"] * 6 + ["system", "tool", "", None, "User", "unknown"])
            text = rng.choice([f"Point {rng.randint(0, 40)}.", f"Is it {rng.randint(0, 40)}? \n", "Yes.", "No!", "It is", "é。", " \t", "", None])
            rows.append((conv_id, rng.choice([turn, turn, 2 * turn, None]), role, text, 0, 0))
    return rows




@pytest.mark.parametrize("seed, n, turns", [(1, 400, 7), (2, 6, 60)])
def test_reports_equal_the_search(spark, seed, n, turns):
    table = conversations(seed, n, turns)
    found = conversation_repair.repair_reports(spark.createDataFrame(table, SCHEMA).repartition(3))
    assert {tuple(r) for r in found.collect()} == expected(table)


def test_long_and_empty_conversations(spark):
    table = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", 0, 0) for i in range(30_000)]
    table += [(None, None, None, None, 0, 0), (2, 5, "user", "x" * 500_000 + ".", 0, 0)]
    docs = spark.createDataFrame(table, SCHEMA)
    found = {r["conv_id"]: r for r in conversation_repair.repair_reports(docs).collect()}
    assert found[1]["cost"] == 0 and found[1]["audit"] == "K" * 30_000
    assert found[None]["audit"] == "D" and found[None]["repaired_sha256"] == hashlib.sha256().hexdigest()
    assert found[2]["audit"] == "D" and found[2]["cost"] == 2
    assert conversation_repair.repair_reports(docs.where("false")).count() == 0


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello.", 0, 0), (1, 1, "user", "Hi, how can I help?", 0, 0), (1, 2, "user", "", 0, 0)]
    found = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in found] == [("K", "user", "Hello."), ("R", "assistant", "Hi, how can I help?"), ("D", "user", "")]
