"""Conversation repair against every possible sequence of edits."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from moneytrail.llm.conversation_repair import repair, repair_conversations, repair_digests

#: Made-up turns: sound, truncated and blank ones, and so few that they repeat.
ROLES = ["user", "assistant", "system", "tool", ""]
TEXTS = ["Yes.", "No!", "Yes", " \n", "so?\t"]


def every_repair(messages, i=0, done=(), audit="", cost=0):
    """(cost, audit, turns) of all repairs with two insertions at most."""
    if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in done)) and i == len(messages):
        yield cost, audit, list(done)
    for role in ("user", "assistant"):
        if audit.count("I") < 2:
            yield from every_repair(messages, i, (*done, (role, "")), audit + "I", cost + 5)
    if i < len(messages):
        role, text = messages[i]
        yield from every_repair(messages, i + 1, done, audit + "D", cost + 2)
        if text.strip() and (role, text) not in messages[:i]:
            stays = 0 if text.strip()[-1] in ".!?" else 5
            if role:
                yield from every_repair(messages, i + 1, (*done, (role, text)), audit + "K", cost + stays)
            for new in ("user", "assistant"):
                yield from every_repair(messages, i + 1, (*done, (new, text)), audit + "R", cost + stays + 1)


@pytest.mark.parametrize("seed", range(120))
def test_no_repair_is_cheaper(seed):
    rng = random.Random(seed)
    messages = [(rng.choice(ROLES[: rng.choice([2, 3, 5])]), rng.choice(TEXTS[: rng.choice([2, 5])]) if rng.random() < 0.6 else f"{i}.") for i in range(rng.randint(0, 5))]
    found = repair(messages)
    assert (found["cost"], found["audit"], found["repaired"]) == min(every_repair(messages))


def test_a_long_conversation_keeps_to_its_band():
    messages = [("system", "Be kind.")] + [(("user", "assistant")[i % 2], f"{i}.") for i in range(3_000)]
    messages[100] = ("user", "Lost")
    found = repair([*messages, ("assistant", "One more.")])
    assert found["cost"] == 6  # the cut turn goes, and with it one neighbour and the last turn
    assert len(found["repaired"]) % 2 == 1 and found["repaired"][0] == ("system", "Be kind.")


def test_faults_and_digests_of_odd_rows(spark):
    # Made up: a repeated row, a cut one, nulls in every column, and a column that clashes with the result.
    rows = [(1, None, "system", "Hello.", 0), (1, 3, "user", "Why?", 0), (1, 3, "user", "Why?", 0), (1, 7, "assistant", "Because", 0), (1, 5, None, None, 0)]
    rows += [(2, None, "user", "Hi.", 0), (None, 1, "assistant", "a.", 0), (None, 0, "user", "u.", 0)]
    found = {r.conv_id: r for r in repair_digests(repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int"))).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 1, 1, 1, 3)
    assert (first.cost, first.audit, first.repaired_sha256) == (8, "RRDDD", hashlib.sha256(b"user:Hello.\nassistant:Why?").hexdigest())
    assert (found[2].gaps, found[2].cost, found[2].audit, found[2].repaired_sha256) == (0, 2, "D", hashlib.sha256(b"").hexdigest())
    assert (found[None].audit, found[None].cost) == ("KK", 0)


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
