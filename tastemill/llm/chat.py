"""Format and parse chat transcripts with a loss mask, using only native Spark expressions.

A *turn* is one input row. Consecutive turns with the same role are merged into a *message*, which is rendered as::

    <|im_start|>role<|im_sep|>first text<|im_next|>second text<|im_end|>

Input is escaped so that it cannot inject a marker, and the original turns can be recovered exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import let, text_or_empty
from tastemill.operators.joins import lookup, union_all
from tastemill.operators.ranking import add_row_numbers
from tastemill.sources.scratch import materialize

_MESSAGES_TYPE = "ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, length: INT>>"
_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")


@dataclass(frozen=True)
class ChatTemplate:
    """The transcript markers, additional ``reserved`` strings to escape, and the role to train on."""

    start: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    between_texts: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        heads = {control[:1] for control in self.controls}
        tails = [control[1:] for control in self.controls]
        if (
            not all(tails)
            or "\\" in "".join(self.controls)
            or heads & set("".join(tails))
        ):
            raise ValueError(
                "control strings need a first character that occurs inside none, and no backslash"
            )
        if any(
            sum(other.startswith(control) for other in self.controls) > 1
            for control in self.controls
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped."""
        return (
            self.start,
            self.after_role,
            self.between_texts,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        r"""Escape control strings: ``</s>`` becomes ``<\/s>``, which becomes ``<\\/s>``. Other text is unchanged."""
        return F.regexp_replace(text, self._head_of_control(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._head_of_control() + r"\\", "$1")

    def _head_of_control(self) -> str:
        """Return a regex matching a control string's first character, even when backslashes follow that character."""
        heads = "".join(sorted({re.escape(control[0]) for control in self.controls}))
        tails = "|".join(
            rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
            for control in self.controls
        )
        return f"([{heads}])(?={tails})"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as a ``transcript`` and ``loss_spans`` per ``conv_id`` and ``segment``.

    A conversation produces ``n_segments`` rows, one per ``turns_per_segment`` turns, so a very long one is spread over
    tasks. Concatenating them gives the full transcript, which does not depend on the segment size. ``n_messages``
    counts the messages that start in a segment. If a segment starts mid-message, ``continued_role`` holds its role.
    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each text of the trained role.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), then role, then text. Duplicate rows
    are kept, and rows with a null ``conv_id`` form one conversation. Extra columns are ignored, and empty input
    produces no rows.
    """
    role = F.coalesce(F.col("role"), F.lit("")).alias("role")
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        role,
        text_or_empty().alias("text"),
    )
    rows = _with_segments(
        turns.select("conv_id", turn.alias("turn")), turns_per_segment
    )
    keys = ["conv_id", "segment", "n_segments"]
    messages = F.col("messages")
    merged = _merge_by_role(F.sort_array(F.collect_list("turn")), template)
    segments = rows.groupBy(*keys).agg(
        merged.alias("merged"),
        *(F.max(name).alias(name) for name in _ADJACENT_ROLE_COLUMNS),
    )
    with_markers = let(
        F.col("merged"),
        lambda merged_messages: _add_message_markers(merged_messages, template),
    )
    is_continuation = messages[0]["opening"] == template.between_texts
    return segments.withColumn("messages", with_markers).select(
        *keys,
        (F.size(messages) - is_continuation.cast("int")).alias("n_messages"),
        _render(messages, template).alias("transcript"),
        _loss_spans(messages, template).alias("loss_spans"),
        F.when(is_continuation, template.unescape(messages[0]["role"])).alias(
            "continued_role"
        ),
    )


def parse_turns(
    transcript: Column,
    template: ChatTemplate = ChatTemplate(),
    continued_role: Column | None = None,
) -> Column:
    """Parse a transcript or segment back into its turns, as an array of unescaped ``role, text`` structs.

    Turns of a message that started in an earlier segment are assigned ``continued_role``.
    """

    def parse_message(message: Column) -> Column:
        def fields_to_turns(fields: Column) -> Column:
            is_continuation = message.startswith(template.between_texts)
            role = (
                F.when(is_continuation, continued_role)
                .otherwise(template.unescape(fields[0]))
                .alias("role")
            )
            texts = F.slice(fields, 2, F.size(fields) - 1)
            return F.transform(
                texts,
                lambda text: F.struct(role, template.unescape(text).alias("text")),
            )

        return let(
            F.split(
                message, _marker_pattern(template.after_role, template.between_texts)
            ),
            fields_to_turns,
        )

    messages = F.array_remove(
        F.split(transcript, _marker_pattern(template.start, template.end)), ""
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_masked_text(
    transcript: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by a transcript's loss mask, concatenated without a separator."""
    span_texts = F.transform(
        spans, lambda span: F.substring(transcript, span["start"] + 1, span["length"])
    )
    return F.array_join(F.transform(span_texts, template.unescape), "")


def _marker_pattern(*markers: str) -> str:
    return "|".join(map(re.escape, markers))


def _with_segments(df: DataFrame, size: int) -> DataFrame:
    """Add ``segment`` and ``n_segments`` columns. Only conversations longer than ``size`` need a distributed sort.

    Extra rows with a null turn give each segment the roles across its boundaries in ``role_before`` and ``role_after``.
    """
    # Wrap the join key in a struct to make it null-safe: structs compare equal even if their fields are null.
    keyed = df.withColumn("chat", F.struct("conv_id"))
    counts = keyed.groupBy("chat").agg(F.ceil(F.count("*") / size).alias("n_segments"))
    long_chats = materialize(counts.filter("n_segments > 1"), "long_chats")
    short_turns = lookup(keyed, long_chats, "chat", "anti").selectExpr(
        *df.columns, "0L AS segment", "1L AS n_segments"
    )
    if long_chats.isEmpty():
        return short_turns.withColumns(
            dict.fromkeys(_ADJACENT_ROLE_COLUMNS, F.lit(None).cast("string"))
        )
    numbered = add_row_numbers(
        lookup(keyed, long_chats, "chat", "inner"), ["turn"], "place", by=["chat"]
    )

    def boundary_roles(name: str, offset: int) -> DataFrame:
        segment = f"floor((place + {offset}) / {size})"
        boundary_turns = numbered.filter(
            f"{segment} != place div {size} AND {segment} BETWEEN 0 AND n_segments - 1"
        )
        return boundary_turns.selectExpr(
            "conv_id", f"{segment} AS segment", "n_segments", f"turn.role AS {name}"
        )

    long_turns = numbered.selectExpr(
        *df.columns, f"place div {size} AS segment", "n_segments"
    )
    return union_all(
        [
            short_turns,
            long_turns,
            boundary_roles("role_before", 1),
            boundary_roles("role_after", -1),
        ]
    )


def _merge_by_role(turns: Column, template: ChatTemplate) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        texts = F.array(turn["text"])
        extended = last.withField("texts", F.concat(last["texts"], texts))
        return F.when(
            last["role"] == turn["role"],
            F.array_append(F.slice(messages, 1, F.size(messages) - 1), extended),
        ).otherwise(
            F.array_append(
                messages, F.struct(turn["role"].alias("role"), texts.alias("texts"))
            )
        )

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            *(template.escape(turn[field]).alias(field) for field in ("role", "text"))
        )

    return F.aggregate(
        F.transform(turns, escape_turn), F.array().cast(_MESSAGES_TYPE), append_turn
    )


def _add_message_markers(messages: Column, template: ChatTemplate) -> Column:
    """Add ``opening`` and ``closing`` markers. A message that spans segments is opened and closed only once."""
    role_before, role_after = (
        template.escape(F.col(name)) for name in _ADJACENT_ROLE_COLUMNS
    )

    def add_markers(message: Column, index: Column) -> Column:
        is_continuation = (index == 0) & (message["role"] == role_before)
        continues_in_next = (index == F.size(messages) - 1) & (
            message["role"] == role_after
        )
        header = F.concat(
            F.lit(template.start), message["role"], F.lit(template.after_role)
        )
        with_opening = message.withField(
            "opening", F.when(is_continuation, template.between_texts).otherwise(header)
        )
        return with_opening.withField(
            "closing", F.when(continues_in_next, "").otherwise(template.end)
        )

    return F.transform(messages, add_markers)


def _render(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        return F.concat(
            message["opening"],
            F.array_join(message["texts"], template.between_texts),
            message["closing"],
        )

    return F.array_join(F.transform(messages, render_message), "")


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def compute_layout(message: Column) -> Column:
        opening_len = F.length(message["opening"])
        closing_len = F.length(message["closing"])
        return F.transform(
            message["texts"],
            lambda text, index: F.struct(
                F.when(index == 0, opening_len)
                .otherwise(len(template.between_texts))
                .alias("before"),
                F.length(text).alias("length"),
                F.when(index == F.size(message["texts"]) - 1, closing_len)
                .otherwise(0)
                .alias("after"),
                (message["role"] == template.trained_role).alias("trained"),
            ),
        )

    def accumulate_spans(acc: Column, layout: Column) -> Column:
        start = acc["position"] + layout["before"]
        span = F.struct(start.alias("start"), layout["length"].alias("length"))
        spans = F.when(layout["trained"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (start + layout["length"] + layout["after"]).alias("position"),
            spans.alias("spans"),
        )

    initial = F.struct(
        F.lit(0).alias("position"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(
        F.flatten(F.transform(messages, compute_layout)), initial, accumulate_spans
    )["spans"]
