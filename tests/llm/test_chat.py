"""Chat formatting. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from moneytrail.llm.chat import CONTROL, conversation_digests, escape, format_conversations, marked_turns, read_turns, render, unescape

PIECES = st.lists(st.sampled_from([*CONTROL, "\\", "<", "s>", "/s>", "[", "INST]", "a", "é", "\n"]), max_size=12).map("".join)


@given(PIECES)
def test_escaping_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


@given(st.lists(st.tuples(PIECES, PIECES), max_size=5))
def test_turns_read_back_and_spans_hold_their_texts(turns):
    messages = [{"role": r, "text": t} for r, t in turns]
    found = render(messages)
    assert read_turns(found.formatted) == turns and not found.rewrites_history
    assert [unescape(found.formatted[a:b]) for a, b in found.texts] == [t for _, t in turns]
    assert "".join(found.formatted[a:b] for a, b in found.turns) == found.formatted


def test_templates_that_rewrite_history_are_found():
    only_last = lambda messages: "".join(m["role"] for m in messages[:-1]) + "".join(m["text"] for m in messages[-1:])
    found = render([{"role": "user", "text": "one"}, {"role": "user", "text": "two"}], only_last)
    assert found.rewrites_history and not found.texts and found.formatted == "usertwo"
    silent = render([{"role": "user", "text": "one"}], lambda messages: "x" * len(messages))
    assert silent.rewrites_history


def test_conversations_with_odd_rows(spark):
    rows = spark.createDataFrame(
        [(1, 1, "assistant", "yes </s>", 0), (1, 0, "user", "a?", 0), (2, 0, None, None, 1), (2, None, "assistant", "", 1), (3, 0, "assistant", "twice", 2), (3, 0, "assistant", "twice", 2), (4, 0, "assistant", "long " * 50_000, 3)],
        "conv_id long, turn long, role string, text string, formatted int",
    )
    formatted = format_conversations(rows)
    texts = {r.conv_id: r.formatted for r in formatted.collect()}
    assert texts[1] == marked_turns([{"role": "user", "text": "a?"}, {"role": "assistant", "text": "yes </s>"}])
    found = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == sha("user\na?\nassistant\nyes </s>\n") and found[1].loss_sha256 == sha("yes </s>")
    assert found[2].turns_sha256 == sha("assistant\n\n\n\n") and found[2].loss_chars == 0
    assert found[3].n_turns == 2 and found[3].loss_sha256 == sha("twicetwice")
    assert found[4].loss_chars == 250_000 and found[4].formatted_chars == len(texts[4])
    assert conversation_digests(format_conversations(rows.limit(0))).count() == 0
