"""Repairs of conversation structure against a plain search. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import product

import pytest

from dockyard.llm.repair import apply_repair, cheapest_repairs, plan_repairs, repair_reports, repaired_turns

ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(letters: str) -> tuple[int, str]:
    """Least cost and first audit for a signature, by trying every edit; up to two insertions in a row."""

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[float, str]:
        options = [(0, "")] if at == len(letters) and last in ("", "a") else []
        if inserted < 2:
            options += [_add(2, "I", best(at, role, inserted + 1)) for role in ALLOWED[last] if role != "s"]
        if at < len(letters):
            letter, extra = letters[at].lower(), letters[at].isupper()
            options.append(_add(3, "D", best(at + 1, last, 0)))
            if letter != "x":
                options += [_add(2 + extra, "R", best(at + 1, role, 0)) for role in ALLOWED[last] if role != "s"]
                if letter in ALLOWED[last]:
                    options.append(_add(extra, "K", best(at + 1, letter, 0)))
        return min(options, default=(float("inf"), ""))

    return best(0, "", 0)


def _add(cost, edit, rest):
    return cost + rest[0], edit + rest[1]


def test_repairs_equal_a_plain_search():
    signatures = ["".join(letters) for length in range(5) for letters in product("suaoxSUA", repeat=length)]
    endings = sorted(signature[::-1] for signature in signatures)
    for ending, repair in zip(endings, cheapest_repairs(endings), strict=True):
        assert repair == searched(ending[::-1]), ending[::-1]


def test_applied_edits_give_pairs():
    turns = [("assistant", "Hello."), ("user", "Hi"), ("assistant", "")]
    assert list(apply_repair("IKRI", turns[:2])) == [("user", ""), ("assistant", "Hello."), ("user", "Hi"), ("assistant", "")]
    assert list(apply_repair("DDD", turns)) == []


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", "Cut off"),
        (3, None, None, None), (3, 7, "tool", " \t\n"),
        (None, 1, "user", "No conversation."),
        (4, 1, "user", "Long. " * 50_000), (4, 2, "assistant", "Short."),
    ]
    return spark.createDataFrame([(*row, "other") for row in rows], "conv_id bigint, turn int, role string, text string, plan string")


def test_faults_and_edits_of_odd_conversations(spark, turns):
    plans = plan_repairs(turns, spark.createDataFrame([(1,), (9,), (None,)], "conv_id bigint"))
    found = {row["conv_id"]: tuple(row)[1:] for row in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
        9: (0, 0, 0, 0, 0, 0, ""),
    }
    kept = sorted(tuple(row) for row in repaired_turns(turns, plans).filter("conv_id < 4").collect())
    assert kept == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (2, 0, "user", "Hi."), (2, 1, "assistant", "Cut off")]
    prints = {row["conv_id"]: row["repaired_sha256"] for row in repair_reports(turns, plans).collect()}
    assert prints[2] == hashlib.sha256(b"user:Hi.\nassistant:Cut off").hexdigest()
    assert prints[3] == prints[9] == hashlib.sha256(b"").hexdigest()


def test_no_turns(turns):
    none = turns.limit(0)
    assert repair_reports(none, plan_repairs(none)).count() == 0
