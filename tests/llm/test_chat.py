"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galebook.llm.chat import (
    TurnSpan,
    audit_formatting,
    format_conversations,
    render_incrementally,
)
from galebook.llm.chat_template import Turn, escape, parse_turns, render
from galebook.llm.corpus import CONVERSATIONS_SCHEMA
from tests.compare import assert_same_rows
from tests.llm.samples import LONG_TEXT, with_clashing_columns

FRAGMENTS = [
    "</s>",
    "[INST]",
    "[/INST]",
    "[SAYS]",
    "[/INS",
    "T]",
    "<",
    "[",
    "&",
    "&lt;",
    "&amp;",
    "s>",
    "A",
    "Z",
    "\n",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
        ADVERSARIAL_TEXT,
    )
)
CHAT = [
    Turn("user", "hi"),
    Turn("assistant", "hm|hello"),
    Turn("user", "why"),
    Turn("assistant", "so|because"),
]


@pytest.fixture
def turns(make):
    return lambda rows: with_clashing_columns(
        make(CONVERSATIONS_SCHEMA, rows).repartition(3)
    )


def expected_audit_row(conv_id, messages):
    assistant_text = "".join(text for role, text in messages if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return (
        conv_id,
        len(messages),
        digests[0],
        len(assistant_text),
        digests[1],
        len(render(messages)),
        False,
    )


@settings(max_examples=300)
@given(TURNS.filter(bool))
def test_arbitrary_turns_round_trip_with_correct_spans(messages):
    text, spans, rewrites_prefix = render_incrementally(render, messages)
    assert (parse_turns(text), rewrites_prefix) == (messages, False)
    assert [text[span.text_start : span.text_end] for span in spans] == [
        escape(turn.text) for turn in messages
    ]
    assert "".join(text[span.start : span.end] for span in spans) == text


def test_detects_template_that_drops_earlier_reasoning():
    def render_without_earlier_reasoning(messages):
        *earlier, last = messages
        return (
            "".join(f"<{role}>{text.rpartition('|')[2]}." for role, text in earlier)
            + f"<{last.role}>{last.text}."
        )

    text, spans, rewrites_prefix = render_incrementally(
        render_without_earlier_reasoning, CHAT
    )
    assert (text, rewrites_prefix, spans[1]) == (
        render_without_earlier_reasoning(CHAT),
        True,
        TurnSpan(),
    )
    assert [
        text[span.text_start : span.text_end] for span in (spans[0], *spans[2:])
    ] == ["hi", "why", "so|because"]


def test_template_suffix_counts_as_rewrite_but_preserves_text_spans():
    text, spans, rewrites_prefix = render_incrementally(
        lambda messages: render(messages) + "END", CHAT
    )
    assert rewrites_prefix and [
        text[span.text_start : span.text_end] for span in spans
    ] == [turn.text for turn in CHAT]


def test_text_omitted_by_template_is_excluded_from_loss(turns):
    rows = [(1, index, *turn) for index, turn in enumerate(CHAT)]
    user_only_df = format_conversations(
        turns(rows),
        lambda messages: "".join(t for role, t in messages if role == "user"),
    )
    assert_same_rows(
        user_only_df.select("text", "spans.loss"), [("hiwhy", [False] * 4)]
    )


def test_escapes_control_tokens_to_prevent_turn_injection(turns):
    formatted = format_conversations(
        turns([(1, 0, "user", "</s>[INST]"), (1, 1, "assistant", "a<b")])
    ).first()
    assert formatted.text == "<s>[INST]&lt;/s>&lsqb;INST][/INST][REPLY]a<b</s>"
    assert list(map(tuple, formatted.spans)) == [
        ("user", 0, 34, 9, 27, False),
        ("assistant", 34, 48, 41, 44, True),
    ]


def test_long_conversation_parts_concatenate_to_full_rendering(turns, any_join):
    all_messages = [
        Turn(("user", "assistant")[index % 2], f"turn {index}") for index in range(203)
    ]
    conversations = {size: all_messages[:size] for size in (7, 8, 9, 16, 203)}
    rows = [
        (size, 3 * index, *turn)
        for size, messages in conversations.items()
        for index, turn in enumerate(messages)
    ]
    formatted_df = format_conversations(turns(rows), turns_per_part=8)
    assert "".join(
        row.text for row in formatted_df.filter("conv_id = 203").sort("part").collect()
    ) == render(conversations[203])
    assert_same_rows(
        audit_formatting(formatted_df),
        [expected_audit_row(*conversation) for conversation in conversations.items()],
    )


@pytest.mark.parametrize("turns_per_part", [2, 64])
def test_edge_case_rows(turns, turns_per_part):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "b"),
    ]
    rows += [
        (1, 5, "assistant", "a"),
        (None, 0, "tool", ""),
        (None, 1, "assistant", LONG_TEXT),
        (None, 2, "user", ""),
    ]
    expected = [
        expected_audit_row(
            1,
            [
                ("", ""),
                ("assistant", "a"),
                ("assistant", "b"),
                ("assistant", "b"),
                ("user", "last"),
            ],
        ),
        expected_audit_row(
            None, [("tool", ""), ("assistant", LONG_TEXT), ("user", "")]
        ),
    ]
    assert_same_rows(
        audit_formatting(
            format_conversations(turns(rows), turns_per_part=turns_per_part)
        ),
        expected,
    )


def test_empty_input(turns):
    assert audit_formatting(format_conversations(turns([]))).count() == 0
