"""Tests for replaying events into messages and round-tripping rendered chats. All chats are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from citytide.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    turns_to_events,
    replay_events,
    format_chats,
    render_messages,
)
from tests.llm.corpus import LONG_TEXT, table
from tests.support import assert_same_rows, physical_plan

EVENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["conv_id", "turn", "seq"], pa.int64()),
        **dict.fromkeys(["kind", "role", "text"], pa.string()),
    }
)
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def test_replays_all_event_types(spark):
    events = [
        (0, 1, "message", "user", "Helo"),
        (1, 2, "message", "assistant", None),
        (1, 3, "delta", None, "Go away"),
        (0, 4, "edit", None, "Hello"),
        (1, 5, "regenerate", None, None),
        (1, 5, "delta", None, "Ha"),
        (1, 6, "delta", None, "ha"),
        (1, 6, "delta", None, "ha"),
        (1, 7, "delta", None, "ha"),
        (1, None, "delta", None, "!"),
        (1, 8, "typing", None, "skipped"),
        (1, 9, None, None, "skipped"),
        (2, 10, "message", "user", "Withdrawn"),
        (2, 11, "delete", None, None),
        (2, 12, "delta", None, " still"),
        (3, 13, "delta", "tool", "No start"),
        (3, 14, "message", "user", "Back"),
        (3, 15, "delete", None, None),
        (3, 16, "edit", None, "Back again"),
        (None, 0, "message", None, None),
    ]
    event_log = table(spark, [(7, *event) for event in events[::-1]], EVENT_SCHEMA)
    turns = [
        ("user", "Hello"),
        ("assistant", "Hahaha!"),
        ("tool", "No start"),
        ("user", "Back again"),
        ("", ""),
    ]
    rendered = format_chats(event_log)
    first, last = rendered.sort("part").collect()
    assert first.text + last.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
    )
    assert [
        first.text[start : start + length] for start, length in first.loss_spans
    ] == ["Hahaha!"]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, tmp_path):
    table(spark, [(1, 1, 1, "message", "user", "Hi")], EVENT_SCHEMA).write.parquet(
        str(tmp_path / "log")
    )
    plan = physical_plan(format_chats(spark.read.parquet(str(tmp_path / "log"))))
    assert len(
        re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)
    ) == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_adversarial_text_and_long_conversations_round_trip(spark):
    rng, template = random.Random(11), ChatTemplate()
    fragments = [
        *template.controls,
        "<|im_end",
        "|>",
        "&",
        "#",
        "&#60;",
        "&#38;",
        "&#10;",
        "<",
        "[",
        "\n",
        "\r",
        "é😀",
        " a",
    ]
    roles = ["user", "assistant", "assistant", None, "user\n<|im_end|>"]

    def generate_content() -> str | None:
        return "".join(rng.choices(fragments, k=rng.randrange(8))) or None

    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.randrange(-20, 300),
            rng.choice(roles),
            generate_content(),
        )
        for _ in range(900)
    ]
    rows += [
        *rows[:20],
        (4, 0, "assistant", LONG_TEXT),
        (4, None, "user", "last"),
        (5, 0, "user", ""),
    ]
    rendered = render_messages(
        replay_events(turns_to_events(table(spark, rows, TURN_SCHEMA)), 16),
        piece_chars=300,
    ).cache()
    rendered_text = "".join(row.text for row in rendered.collect())
    assert [rendered_text.count(token) for token in template.controls] == [
        len(rows)
    ] * 2 + [0] * len(template.reserved)
    assert (
        rendered.where("conv_id = 1").selectExpr("max(length(text))").first()[0] < 500
    )

    def compute_expected_digests(conv_id: int | None) -> tuple:
        turns = sorted(
            (turn is None, turn, role or "", content or "")
            for cid, turn, role, content in rows
            if cid == conv_id
        )
        transcript = "".join(f"{role}\n{content}\n" for *_, role, content in turns)
        loss_text = "".join(
            content for *_, role, content in turns if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest

    assert_same_rows(
        compute_chat_digests(rendered).drop("formatted_chars"),
        map(compute_expected_digests, {row[0] for row in rows}),
    )


def test_rejects_delimiters_that_can_overlap():
    with pytest.raises(ValueError, match="###"):
        ChatTemplate(opening="###")


def test_empty_input(spark):
    assert (
        compute_chat_digests(format_chats(table(spark, [], EVENT_SCHEMA))).collect()
        == []
    )
