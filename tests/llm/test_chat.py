"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from meterhouse.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    parse_conversations,
)
from tests.llm.corpus import frame, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_WITH_TEMPLATE_MARKERS = "\\### Assistant: </turn> ok"

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate(opening="<|start|>", separator="\n", closing="<|end|>", labels={}),
    ChatTemplate(opening="[[", separator="]]", closing="\n\n", escape="^"),
]


def compute_expected_digest(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_turns_round_trip(template):
    rng = random.Random(6)
    markers = [template.opening, template.separator, template.closing, template.escape]
    fragments = [*markers, *"".join(markers), "User", "user", "\n", "x", "😀"]

    def generate_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    for _ in range(4000):
        turns = [(generate_text(2), generate_text(8)) for _ in range(3)]
        parsed = template.parse("".join(template.render(*turn) for turn in turns))
        assert [turn[:2] for turn in parsed] == turns


def test_only_conflicts_are_escaped():
    template = ChatTemplate()
    assert template.render("user", r"# \frac <b>") == "### User: # \\frac <b></turn>\n"
    assert template.render("user", "<b></turn>") == "### User: <b>\\</turn></turn>\n"
    assert template.render("User", "") == "### \\User: </turn>\n"
    assert template.parse("### User: a ### Assistant: b</turn>\n") is None
    with pytest.raises(ValueError):
        ChatTemplate(closing="\\end")


def test_loss_mask_covers_exactly_the_assistant_text(spark):
    turns = [
        ("user", TEXT_WITH_TEMPLATE_MARKERS),
        ("assistant", TEXT_WITH_TEMPLATE_MARKERS),
        ("user", "😀"),
        ("assistant", "Yes\\"),
    ]
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)][::-1]
    row = parse_conversations(
        format_conversations(frame(spark, rows, TURN_SCHEMA))
    ).first()
    assert (row.turns, row.loss_text, row.n_escaped) == (
        turns,
        TEXT_WITH_TEMPLATE_MARKERS + "Yes\\",
        3,
    )
    assert row.is_whole and row.formatted[slice(*row.loss_spans[1])] == "Yes\\\\"


def test_large_conversation_is_split_without_data_loss(spark):
    turns = [
        (("user", "assistant")[i % 2], f"{i} {TEXT_WITH_TEMPLATE_MARKERS}")
        for i in range(500)
    ]
    turns_df = frame(
        spark,
        [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)],
        TURN_SCHEMA,
    )
    parts_df = format_conversations(turns_df, turns_per_section=64, max_part_chars=1000)
    assert parts_df.count() > 16 and parts_df.filter("is_whole").isEmpty()
    assert compute_conversation_digests(parts_df).first()[
        1:5
    ] == compute_expected_digest(turns)


def test_handles_edge_case_rows(spark):
    long_text = "#\\ ### " * 200_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
        ],
        *[
            (1, -3, None, None),
            (None, 0, "assistant", ""),
            (2, 0, "assistant", long_text),
        ],
        (3, 5000, "user", "starts late"),
    ]
    turns_df = with_conflicting_columns(
        frame(spark, rows, TURN_SCHEMA), "formatted", "section", "conversation"
    )
    digests = compute_conversation_digests(format_conversations(turns_df)).collect()
    assert {row.conv_id: row[1:5] for row in digests} == {
        1: compute_expected_digest(
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        None: compute_expected_digest([("assistant", "")]),
        2: compute_expected_digest([("assistant", long_text)]),
        3: compute_expected_digest([("user", "starts late")]),
    }
    assert (
        compute_conversation_digests(
            format_conversations(frame(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
