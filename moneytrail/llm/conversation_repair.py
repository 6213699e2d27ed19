"""Repairs conversations whose turns are damaged, with the fewest changes, and says what it changed.

A sound conversation is empty, or a user and an assistant take turns after at most one system
message. Its roles then spell a target: ``uaua...`` of some length, perhaps after an ``s``. Turns
are aligned to the targets of every length that can still win. Seen from their ends these
targets are the same string, so one table of edit distances serves them all, and a repair that
is quickly found limits the table to a band around its diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SOUND_ENDS = (".", "!", "?")
LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}

#: Costs of edits; a truncated turn that stays costs ``TRUNCATED`` on top.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5


@dataclass
class Turn:
    role: str
    text: str
    fault: str = ""

    @property
    def initial(self) -> str:
        return self.role[:1]

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def kept_cost(self) -> int:
        return TRUNCATED if self.fault == "truncated" else 0


def with_faults(messages: Sequence[tuple[str, str]]) -> list[Turn]:
    """Turns with the first fault of each: ``blank``, ``duplicate`` of an earlier one, or ``truncated``."""
    seen, turns = set(), []
    for role, text in messages:
        said = text.rstrip(SPACES)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said.endswith(SOUND_ENDS) else "truncated"
        turns.append(Turn(role, text, fault))
        seen.add((role, text))
    return turns


def _quick_cost(turns: Sequence[Turn]) -> int:
    """Cost of a repair that is easy to find: take turns by rerole, or delete everything."""
    stay = [t for t in turns if not t.must_go]
    wrong = sum(t.initial != "ua"[i % 2] for i, t in enumerate(stay))
    taking_turns = DELETE * (len(turns) - len(stay)) + REROLE * wrong + sum(t.kept_cost for t in stay) + INSERT * (len(stay) % 2)
    return min(taking_turns, DELETE * len(turns))


class Alignments:
    """Edit distances between the last turns of a conversation and the last roles of the targets."""

    def __init__(self, turns: Sequence[Turn]):
        self.turns, self.limit = turns, _quick_cost(turns)
        self.costs: list[dict[int, int]] = [{} for _ in range(len(turns) + 1)]
        for i in range(len(turns), -1, -1):
            left = len(turns) - i
            for roles in range(max(0, left - self.limit // DELETE), left + self.limit // INSERT + 1):
                options = [cost for _, cost, _, _ in self._edits(i, roles)]
                if options or not (left or roles):
                    self.costs[i][roles] = min(options, default=0)

    def _edits(self, i: int, roles: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits that may come first when turns from ``i`` on become ``roles`` roles: initial, total
        cost, and where they lead, in order of their initials."""

        def total(cost: int, to: int, then: int):
            return cost + self.costs[to][then] if then in self.costs[to] else None

        turn, next_role = self.turns[i] if i < len(self.turns) else None, "ua"[roles % 2]
        edits = [("D", DELETE, i + 1, roles)] if turn else []
        if roles:
            edits.append(("I", INSERT, i, roles - 1))
        if turn and roles and not turn.must_go:
            if turn.initial == next_role:
                edits.append(("K", turn.kept_cost, i + 1, roles - 1))
            edits.append(("R", REROLE + turn.kept_cost, i + 1, roles - 1))
        for initial, cost, to, then in edits:
            if (whole := total(cost, to, then)) is not None:
                yield initial, whole, to, then

    def audit(self, i: int, roles: int) -> str:
        """Initials of the cheapest edits from turn ``i`` on, the least string of equally cheap ones."""
        found = []
        while i < len(self.turns) or roles:
            initial, _, i, roles = next(e for e in self._edits(i, roles) if e[1] == self.costs[i][roles])
            found.append(initial)
        return "".join(found)

    def best(self) -> tuple[int, str]:
        """Cost and audit of the cheapest repair over all targets."""
        starts = [(cost, "", 0, roles) for roles, cost in self.costs[0].items() if roles % 2 == 0]
        for i, turn in enumerate(self.turns):  # a system message comes first, so all before it go
            if turn.initial == "s" and not turn.must_go:
                opening = DELETE * i + turn.kept_cost
                starts += [(opening + cost, "D" * i + "K", i + 1, roles) for roles, cost in self.costs[i + 1].items() if roles and roles % 2 == 0]
        least = min(cost for cost, *_ in starts)
        return least, min(opening + self.audit(i, roles) for cost, opening, i, roles in starts if cost == least)


def apply_edits(turns: Sequence[Turn], audit: str) -> list[tuple[str, str]]:
    """Roles and texts of the repaired conversation. Its length tells whether it opens with a system message."""
    rest, found = iter(turns), []
    system = (len(audit) - audit.count("D")) % 2
    for edit in audit:
        turn = next(rest) if edit != "I" else Turn("", "")
        role = ROLES["ua"[(len(found) - system) % 2]]
        if edit != "D":
            found.append((turn.role if edit == "K" else role, turn.text))
    return found


def repair(messages: Sequence[tuple[str, str]]) -> dict:
    """Faults, cost, audit and repaired turns of one conversation of (role, text) pairs."""
    turns = with_faults(messages)
    cost, audit = Alignments(turns).best()
    faults = [t.fault for t in turns]
    illegal = sum(a.initial + b.initial not in LEGAL for a, b in zip(turns, turns[1:], strict=False))
    counts = {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}
    return counts | {"illegal": illegal, "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit)}


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id``: faults found, edits made, and the ``repaired`` turns.

    ``gaps`` counts the numbers missing among those in ``turn``, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault first, ``illegal`` the neighbours whose roles can't
    follow one another. ``audit`` has an initial for every edit: Keep, Rerole, Delete or Insert.
    Turns go by ``turn``, nulls first, then role and text, so ties have a fixed order. Null roles
    and texts count as empty; other columns are ignored.
    """
    message = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    conversations = rows.select("conv_id", message.alias("message"), F.col("message.turn").alias("turn")).groupBy("conv_id")
    ordered = conversations.agg(F.sort_array(F.collect_list("message")).alias("messages"), gaps.alias("gaps"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([repair([(m["role"], m["text"]) for m in messages]) for messages in batch["messages"]], columns=[*counts, "audit", "repaired"])
            found["repaired"] = [[{"role": role, "text": text} for role, text in turns] for turns in found["repaired"]]
            yield pd.concat([batch[["conv_id", "gaps"]], found], axis=1)

    key = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(repaired, f"conv_id {key}, gaps long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired array<struct<role: string, text: string>>")


def repair_digests(report: DataFrame) -> DataFrame:
    """The report with a SHA-256 of the repaired turns, as lines of ``role:text``, in their place."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return report.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
