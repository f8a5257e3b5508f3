"""Repairs of conversations against an exhaustive search. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from jobwatch.llm import conversations
from jobwatch.llm.conversations import Turn, plan_repair, repair_reports, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, place int, edit string"


def plain_repair(turns: list[Turn]) -> tuple[int, str]:
    """Least cost and edits, by trying edits in the order of their cost."""
    left: list = [(0, "", 0, "")]
    best = None
    while left and (best is None or left[0][0] <= best[0]):
        cost, edits, done, roles = heapq.heappop(left)
        last = roles[-1:]
        if done == len(turns) and last in ("", "a"):
            best = min(best or (cost, edits), (cost, edits))
        added = "a" if last == "u" else "u"
        heapq.heappush(left, (cost + 2, edits + "I", done, roles + added))
        if done == len(turns):
            continue
        heapq.heappush(left, (cost + 3, edits + "D", done + 1, roles))
        initial, fault = turns[done]
        if fault not in ("blank", "duplicate"):
            cut = int(fault == "truncated")
            heapq.heappush(left, (cost + 2 + cut, edits + "R", done + 1, roles + added))
            if initial == added or (initial == "s" and not roles):
                heapq.heappush(left, (cost + cut, edits + "K", done + 1, roles + initial))
    return best


def made_up(seed: int, most: int) -> list[Turn]:
    chance = random.Random(seed)
    return [Turn(chance.choice(["s", "u", "a", "x", ""]), chance.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(chance.randint(0, most))]


def test_repairs_are_the_cheapest_and_least():
    for seed in range(1500):
        turns = made_up(seed, 5)
        assert plan_repair(turns) == plain_repair(turns), turns


def test_blocks_change_nothing(monkeypatch):
    cases = [made_up(seed, 70) for seed in range(200)]
    whole = [plan_repair(turns) for turns in cases]
    monkeypatch.setattr(conversations, "BLOCK", 4)
    assert [plan_repair(turns) for turns in cases] == whole


@pytest.fixture
def turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "What now"), (2, 0, "user", "What now"), (2, 5, "assistant", "Wait."), (2, 3, "user", " \t"),
        (3, 1, "user", "One."), (3, 2, "user", "Two."), (3, None, "assistant", "First."),
        (4, None, None, None), (5, 7, "assistant", "Größe, 東京 🙂."), (None, 1, "user", "No id."),
        (6, 1, "tool", "Result."), (6, 2, "assistant", "Done."),
    ]
    return spark.createDataFrame([(*r, 0, "other") for r in rows], SCHEMA)


def lines(*said: str) -> str:
    return hashlib.sha256("\n".join(said).encode()).hexdigest()


def test_reports(turns):
    found = {r.conv_id: tuple(r)[1:] for r in repair_reports(turns).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, digest, edits
    assert found == {
        1: (0, 0, 0, 0, 0, 0, lines("system:Be brief.", "user:Hello?", "assistant:Hi!"), "KKK"),
        2: (3, 1, 1, 1, 2, 7, lines("user:What now", "assistant:Wait."), "KDDK"),
        3: (0, 0, 0, 0, 1, 4, lines("user:", "assistant:First.", "user:One.", "assistant:Two."), "IKKR"),
        4: (0, 1, 0, 0, 0, 3, lines(), "D"),
        5: (0, 0, 0, 0, 0, 2, lines("user:", "assistant:Größe, 東京 🙂."), "IK"),
        6: (0, 0, 0, 0, 1, 2, lines("user:Result.", "assistant:Done."), "RK"),
        None: (0, 0, 0, 0, 0, 2, lines("user:No id.", "assistant:"), "KI"),
    }


def test_repaired_turns(turns):
    found = sorted((r for r in repair_turns(turns).collect() if r.conv_id in (2, 3)), key=lambda r: (r.conv_id, r.place))
    assert [tuple(r) for r in found] == [
        (2, 1, "K", 0, "user", "What now"), (2, 2, "D", 0, None, None), (2, 3, "D", 3, None, None), (2, 4, "K", 5, "assistant", "Wait."),
        (3, 1, "I", None, "user", ""), (3, 2, "K", None, "assistant", "First."), (3, 3, "K", 1, "user", "One."), (3, 4, "R", 2, "assistant", "Two."),
    ]


def test_long_and_missing_conversations(spark, monkeypatch):
    said = [(9, k, "user" if k % 2 == 0 else "assistant", f"{'word ' * 2000}{k}.") for k in range(2400)]
    table = spark.createDataFrame([(*r, 0, "") for r in said], SCHEMA)
    report = repair_reports(table.where("turn <> 1200")).collect()[0]
    assert (report.gaps, report.cost, report.illegal) == (1, 2, 1)
    assert report.audit.count("K") == 2399 and report.audit.index("I") == 1200
    assert repair_reports(table.limit(0)).isEmpty() and repair_turns(table.limit(0)).isEmpty()
