"""Conversation repair against a search of all cheap edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from talentscope.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit int"


def faults_of(turns: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_repair(turns: list[tuple]) -> tuple[int, str, str]:
    """Dijkstra over (cost, edits): the first complete repair is the cheapest and, among those, first in ASCII order."""
    faults = faults_of(turns)
    queue, done = [(0, "", 0, "", "")], set()
    while queue:
        cost, audit, at, roles, text = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, text
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles, audit) in done or cost > 4 * len(turns):
            continue
        done.add((at, roles, audit))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], f"{text}{role}:\n"))
        if at < len(turns):
            _, own, words = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, text))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + own[:1], f"{text}{own}:{words}\n"))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, roles + role[0], f"{text}{role}:{words}\n"))
    raise AssertionError("every conversation can be emptied")


def expected_row(turns: list[tuple]) -> tuple:
    turns = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = faults_of(turns)
    numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, text = cheapest_repair(turns)
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text[:-1].encode()).hexdigest()


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(8)
    texts = ["Yes.", "No!", "Why? \n", "and then", " \t", "", None, "Well.", "é", "One.", "Two.", "Three?"]
    found = {None: [(0, "user", "Hello."), (1, "assistant", "Hello.")]}
    for conv_id in range(250):
        found[conv_id] = [
            (draw.choice([i, i, i, i + 1, None]), draw.choice(["user", "assistant", "user", "assistant", "system", None]), draw.choice(texts))
            for i in range(draw.randint(1, 7))
        ]
    return found


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_repairs_are_cheapest_whatever_the_batches(spark, made_up, batch_rows):
    rows = [(conv_id, *turn, "x", 1) for conv_id, turns in made_up.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        wanted = spark.createDataFrame([(i,) for i in [*made_up, 777, 5]], "conv_id long")
        found = {row.conv_id: tuple(row)[1:] for row in conversations.repair_report(turns, wanted).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found.pop(777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {conv_id: expected_row(turns) for conv_id, turns in made_up.items()}


def test_long_conversation_and_repaired_turns(spark):
    """Two system turns within a long exchange: the repaired turns alternate and keep their texts."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000)]
    rows += [(1, 500, "system", "Be kind."), (1, 9001, "system", "Be brief.")]
    found = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    kept = [row for row in found if row.edit != "D"]
    assert [row.role for row in found if row.edit == "D"] == ["system", "system"]
    assert [row.text for row in kept] == [f"Turn {i}." for i in range(30_000)]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(turns, turns).count() == conversations.repair_conversations(turns).count() == 0
