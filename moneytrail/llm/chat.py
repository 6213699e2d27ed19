"""Chat conversations as training text, with each turn's place found from the template's output alone.

The template is a black box from messages to text. Rendering successive prefixes of a
conversation and comparing consecutive outputs gives the span each turn added. A template
whose longer output doesn't begin with its shorter one has rewritten history; its spans
would be wrong, so the conversation is marked and gets none.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]

#: Strings that mark turns for the model, and must not come from a text.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)


def escape(text: str) -> str:
    """Double every backslash, then break each control string with a single one."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def marked_turns(messages: list[Message]) -> str:
    """The default template: role and text of each turn between control strings."""
    return "".join(f"<s>{escape(m['role'])}[INST]{escape(m['text'])}[/INST]</s>" for m in messages)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts back from what ``marked_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class Rendered:
    """Formatted text; ``turns`` and ``texts`` hold a (start, end) for each message."""

    formatted: str
    rewrites_history: bool = False
    turns: list[tuple[int, int]] = field(default_factory=list)
    texts: list[tuple[int, int]] = field(default_factory=list)


def _first_difference(a: str, b: str, start: int) -> int:
    """Offset of the first character that differs, at or after ``start``."""
    while a[start : start + 1] == b[start : start + 1]:
        start += 1
    return start


def render(messages: list[Message], template: Template = marked_turns) -> Rendered:
    """Render ``messages`` prefix by prefix and locate every turn, and the text inside it.

    A text's place is found with two probes: the same prefix with the last text replaced by
    one letter, then by another. The outputs first differ where the text begins.
    """
    before, out = template([]) if messages else "", Rendered("")
    for i, message in enumerate(messages):
        now = template(messages[: i + 1])
        if not now.startswith(before):
            return Rendered(template(messages), rewrites_history=True)
        one, other = (template([*messages[:i], message | {"text": probe}]) for probe in "xy")
        if one == other or len(one) != len(other) or not one.startswith(before):
            return Rendered(template(messages), rewrites_history=True)
        start = _first_difference(one, other, len(before))
        out.turns.append((len(before), len(now)))
        out.texts.append((start, len(now) - (len(one) - start - 1)))
        before = now
    out.formatted = before
    return out


def format_conversations(rows: DataFrame, template: Template = marked_turns, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``rewrites_history``, ``turn_spans`` and
    ``loss_spans`` (the texts of ``trained_role``), as character offsets.

    Turns go by ``turn``, nulls first, then role and text, so ties and repeated rows have a
    fixed order and all stay. Null roles and texts count as empty. Other columns are ignored.
    """
    turns = rows.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("message"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for conv_id, messages in zip(batch["conv_id"], batch["messages"], strict=True):
                plain = [{"role": m["role"], "text": m["text"]} for m in messages]
                r = render(plain, template)
                spans = [{"start": a, "end": b} for a, b in r.turns]
                loss = [{"start": a, "end": b} for m, (a, b) in zip(plain, r.texts, strict=False) if m["role"] == trained_role]
                found.append((conv_id, r.formatted, r.rewrites_history, spans, loss))
            yield pd.DataFrame(found, columns=["conv_id", "formatted", "rewrites_history", "turn_spans", "loss_spans"])

    spans = "array<struct<start: int, end: int>>"
    key = rows.schema["conv_id"].dataType.simpleString()
    return conversations.mapInPandas(formatted, f"conv_id {key}, formatted string, rewrites_history boolean, turn_spans {spans}, loss_spans {spans}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what ``marked_turns`` output says when read back.

    ``turns_sha256`` covers role and text of each turn, a line break after either;
    ``loss_sha256`` the unescaped text under the loss spans, in order.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"], strict=True):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                sha = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, loss)]
                found.append((conv_id, len(turns), sha[0], len(loss), sha[1], len(text)))
            yield pd.DataFrame(found, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    key = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(
        digests, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
