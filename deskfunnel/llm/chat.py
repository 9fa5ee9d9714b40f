"""Format conversations with any chat template and locate each turn's span in the output.

The template is treated as a black box. Successively longer prefixes of a conversation are rendered,
and the text each one appends is that turn's span. If an output does not start with the previous
one, the template rewrites history, for example by dropping the reasoning from earlier answers.
"""

from bisect import bisect_left
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    isnull,
    lit,
    md5,
    sort_array,
    struct,
    substring,
)

from deskfunnel.llm.columns import text_or_empty, with_struct_fields
from deskfunnel.llm.tasks import map_slices
from deskfunnel.llm.templates import MarkerTemplate, Template, Turn
from deskfunnel.operators.sequences import Sequences, running_sum

# Rendering every prefix takes time quadratic in the number of turns.
TURNS_PER_PART = 128

_TURNS_PER_SLICE = 4096
_SPAN_TYPE = pa.struct(
    [
        ("role", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("text_start", pa.int64()),
        ("text_end", pa.int64()),
        ("in_loss", pa.bool_()),
    ]
)
_FORMATTED_CHAT_TYPE = pa.struct(
    [
        ("formatted", pa.string()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("rewrites_history", pa.bool_()),
    ]
)


def format_chats(
    turns: DataFrame,
    template: Template = MarkerTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversation turns (`conv_id`, `turn`, `role`, `text`) as training examples.

    A conversation longer than `turns_per_part` turns is split into consecutive examples that
    separate tasks can render; no turn is dropped. The result has `conv_id`, a zero-based `part`
    and the fields returned by `render_with_spans`.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Rows are ordered by `turn`, nulls last, with ties broken by role, text prefix and text hash.
    Duplicate rows become duplicate turns. Other columns are ignored; empty input yields no examples.
    """
    df = turns.select("conv_id", "turn", text_or_empty("role"), text_or_empty("text"))
    df = df.toDF("conv_id", "turn", "role", "text").withColumns(
        {
            "unnumbered": isnull("turn"),
            "opening": substring("text", 1, 32),
            "digest": md5("text"),
        }
    )
    sequences = Sequences(
        df, ["conv_id"], ["unnumbered", "turn", "role", "opening", "digest"]
    )
    parts = (
        sequences.scan(df, place=running_sum(lit(1)))
        .groupBy("conv_id", floor((col("place") - 1) / turns_per_part).alias("part"))
        .agg(sort_array(collect_list(struct("place", "role", "text"))).alias("turns"))
    )
    render = partial(_render_slice, template, tuple(loss_roles))
    rendered = map_slices(
        turns.sparkSession, render, col("turns"), _FORMATTED_CHAT_TYPE, _TURNS_PER_SLICE
    )
    return with_struct_fields(parts, rendered, _FORMATTED_CHAT_TYPE.names).drop("turns")


def render_with_spans(
    template: Template, turns: Sequence[Turn], loss_roles: Sequence[str]
) -> dict:
    """Return the `formatted` text, its per-turn `spans`, and a `rewrites_history` flag.

    Each span holds the `role`, the turn's `start` and `end`, the message's `text_start` and
    `text_end`, and the loss mask flag `in_loss`. Offsets are in code points and ends are exclusive.
    If the template rewrites history, `start` and `end` are null and messages are located in the
    final text; a message missing from it has null offsets and is excluded from the loss.
    """
    formatted = ""
    offsets = [0]
    rewrites_history = False
    for num_turns in range(1, len(turns) + 1):
        previous = formatted
        formatted = template(turns[:num_turns])
        rewrites_history = rewrites_history or not formatted.startswith(previous)
        offsets.append(len(formatted))

    spans = []
    for index, (role, _) in enumerate(turns):
        if rewrites_history:
            turn_span = (None, None)
            message_span = _find_message_span(template, turns, index, formatted)
        else:
            turn_span = offsets[index], offsets[index + 1]
            message_span = _find_message_span(
                template, turns[: index + 1], index, formatted[: turn_span[1]]
            )
        in_loss = message_span is not None and role in loss_roles
        spans.append((role, *turn_span, *(message_span or (None, None)), in_loss))
    return {
        "formatted": formatted,
        "spans": spans,
        "rewrites_history": rewrites_history,
    }


def _render_slice(
    template: Template, loss_roles: Sequence[str], parts: pa.Array
) -> pa.Array:
    chats = [
        [Turn(row["role"], row["text"]) for row in part] for part in parts.to_pylist()
    ]
    return pa.array(
        [render_with_spans(template, chat, loss_roles) for chat in chats],
        _FORMATTED_CHAT_TYPE,
    )


def _find_message_span(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int] | None:
    """Locate a message by substituting two probes and matching their common prefix and suffix."""
    output_a, output_b = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in "ab"
    )
    prefix = _common_prefix(output_a, output_b)
    suffix = _common_prefix(output_a[::-1], output_b[::-1])[::-1]
    if (
        output_a != output_b
        and output.startswith(prefix)
        and output.endswith(suffix, len(prefix))
    ):
        return len(prefix), len(output) - len(suffix)
    return None


def _common_prefix(left: str, right: str) -> str:
    length = bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )
    return left[:length]
