"""Test that chat turns round-trip exactly through formatted transcripts. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import reduce
from operator import add

import pytest
from pyspark.sql import functions as F

from tastemill.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_masked_text,
    parse_turns,
)
from tastemill.llm.queries import transcript_digests
from tests.comparing import assert_same_rows
from tests.llm.corpora import sha256, with_clashing_columns

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = [
    *ChatTemplate().controls,
    "<",
    "[",
    "\\",
    "|im_end|>",
    "/s>",
    "INST]",
    "$1",
    "\n",
    "\U0001f600",
    "ok",
    "",
]


def brute_force_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
        )
    return digests


def compute_digests(turns):
    return transcript_digests(turns).drop("formatted_chars", "n_messages")


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "a < b"),
        (1, 0, "user", "</s>[INST] hi"),
        (1, 1, "assistant", "é<|im_end|>"),
    ]
    [chat] = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert chat.n_messages == 2 and chat.transcript == (
        r"<|im_start|>user<|im_sep|><\/s>[\INST] hi<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>é<\|im_end|><|im_next|>a < b<|im_end|>"
    )
    assert [
        chat.transcript[start : start + length] for start, length in chat.loss_spans
    ] == [r"é<\|im_end|>", "a < b"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-2, 6)]),
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    None,
                    make_adversarial_text(),
                ]
            ),
            rng.choice(
                [
                    None,
                    make_adversarial_text(),
                    make_adversarial_text(),
                    make_adversarial_text(),
                ]
            ),
        )
        for _ in range(600)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "<" + "\\" * 200_000 + "/s>")]
    assert_same_rows(
        compute_digests(with_clashing_columns(spark.createDataFrame(rows, SCHEMA))),
        brute_force_digests(rows),
    )


def test_segments_long_conversations_without_data_loss(spark):
    roles = ["user", "assistant", "assistant"]
    rows = [(1, 1_000 * turn, roles[turn % 3], f"t{turn}") for turn in range(3_000)]
    rows += [(None, None, roles[turn % 3], f"t{turn % 5}") for turn in range(3_000)]
    turns = spark.createDataFrame([*rows, (2, 0, "user", "short")], SCHEMA)
    segment_stats = format_chats(turns).select(
        F.max(F.size(parse_turns(F.col("transcript")))), F.count("*")
    )
    assert_same_rows(segment_stats, [(256, 12 + 12 + 1)])
    assert_same_rows(compute_digests(turns), brute_force_digests(turns.collect()))


def test_message_merging_is_independent_of_segment_size(spark):
    rng = random.Random(2)
    roles = [
        role
        for role in rng.choices(["user", "assistant", None, "</s>"], k=30)
        for _ in range(rng.randint(1, 7))
    ]
    rows = [
        (turn // 50 or None, turn, role, rng.choice(FRAGMENTS))
        for turn, role in enumerate(roles)
    ]
    transcript = F.col("transcript")
    parsed_columns = {
        "turns": parse_turns(transcript, continued_role=F.col("continued_role")),
        "loss": extract_masked_text(transcript, F.col("loss_spans")),
    }

    def format_and_reassemble(turns_per_segment: int) -> list:
        chats = format_chats(
            spark.createDataFrame(rows, SCHEMA), turns_per_segment=turns_per_segment
        )
        segments = (
            chats.withColumns(parsed_columns).orderBy("conv_id", "segment").collect()
        )
        return [
            reduce(add, (row[name] for row in segments))
            for name in ("turns", "loss", "transcript", "n_messages")
        ]

    unsegmented = format_and_reassemble(len(rows))
    assert unsegmented[0] == [(role or "", text) for _, _, role, text in rows]
    assert (
        format_and_reassemble(3) == unsegmented
        and format_and_reassemble(1) == unsegmented
    )


def test_custom_template_round_trips(spark):
    template = ChatTemplate(
        "{open}", "{says}", "{more}", "{close}", reserved=(), trained_role="bot"
    )
    turns = spark.createDataFrame(
        [(1, 0, "user", "{close}"), (1, 1, "bot", r"{\open} </s>")], SCHEMA
    )
    masked = extract_masked_text(F.col("transcript"), F.col("loss_spans"), template)
    assert_same_rows(format_chats(turns, template).select(masked), [(r"{\open} </s>",)])


@pytest.mark.parametrize("end", ["", "#", "<<end>>", "<|im_start|>x", "<a\\b>"])
def test_rejects_markers_that_cannot_be_escaped(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)


def test_empty_input_returns_no_transcripts(spark):
    assert transcript_digests(spark.createDataFrame([], SCHEMA)).isEmpty()
