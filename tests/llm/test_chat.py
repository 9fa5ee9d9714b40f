"""Tests for chat formatting. All conversations and their control strings are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskfunnel.llm.chat import format_chats, render_with_spans
from deskfunnel.llm.templates import MarkerTemplate, Turn
from tests.llm.texts import with_passthrough_columns

TEMPLATE = MarkerTemplate()
CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_sep|>",
    "</s>",
    "[INST]",
    "|im_end|>",
    *"<\\\nab🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def get_message_texts(example: dict) -> list[str | None]:
    spans = example["spans"]
    return [
        start and example["formatted"][start:end] for _, _, _, start, end, _ in spans
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.builds(Turn, st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        max_size=5,
    )
)
def test_turns_round_trip_with_exact_spans(turns):
    example = render_with_spans(TEMPLATE, turns, ["assistant"])
    formatted = example["formatted"]

    assert TEMPLATE.read(formatted) == turns
    assert formatted.count(TEMPLATE.closing) == len(turns) and "</s>" not in formatted
    assert [TEMPLATE.unescape(text) for text in get_message_texts(example)] == [
        turn.text for turn in turns
    ]
    for turn, (_, start, end, _, _, in_loss) in zip(turns, example["spans"]):
        assert (formatted[start:end], in_loss) == (
            TEMPLATE([turn]),
            turn.role == "assistant",
        )
    assert not example["rewrites_history"]


def test_history_rewriting_template_is_detected_and_masked_correctly():
    def strip_earlier_reasoning(turns):
        texts = [text.rpartition("</think>")[2] for _, text in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(f"[{turn.role}] {text}\n" for turn, text in zip(turns, texts))

    turns = [Turn("assistant", "hm</think>Yes."), Turn("user", "Sure?")]
    turns.append(Turn("assistant", "so</think>No."))
    example = render_with_spans(strip_earlier_reasoning, turns, ["assistant"])

    assert example["rewrites_history"]
    assert get_message_texts(example) == ["Yes.", "Sure?", "so</think>No."]
    assert not render_with_spans(strip_earlier_reasoning, turns[1:], ["assistant"])[
        "rewrites_history"
    ]


def test_message_omitted_by_template_is_excluded_from_loss():
    turns = [Turn("assistant", "gone"), Turn("assistant", "kept")]
    example = render_with_spans(
        lambda turns: f"> {turns[-1].text}", turns, ["assistant"]
    )
    assert get_message_texts(example) == [None, "kept"]
    assert [span[-1] for span in example["spans"]] == [False, True]


def test_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="two characters"):
        MarkerTemplate(separator="\n")


def test_custom_template_runs_on_executors(spark):
    def render_instruct_format(turns):
        formats = {"user": "[INST] {} [/INST]", "assistant": " {}</s>"}
        return "<s>" + "".join(
            formats[role].format(text.strip()) for role, text in turns
        )

    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", " a "), (1, 0, "user", "b")], CHAT_SCHEMA
    )
    example = format_chats(turns_df, render_instruct_format).first().asDict()

    assert example["formatted"] == "<s>[INST] b [/INST] a</s>"
    assert example["spans"] == [
        ("user", 0, 19, 10, 11, False),
        ("assistant", 19, 25, 20, 21, True),
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "é\\" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (1, 0, "user", "a"),
    ]
    rows += [(None, 5, "assistant", long_text)] * 2
    turns_df = with_passthrough_columns(
        spark.createDataFrame(rows, CHAT_SCHEMA), "place", "part", "formatted"
    )
    chats = {
        row.conv_id: TEMPLATE.read(row.formatted)
        for row in format_chats(turns_df).collect()
    }

    assert chats[1] == [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
    assert chats[None] == [("assistant", long_text)] * 2
    assert format_chats(turns_df.limit(0)).isEmpty()


def test_splits_large_conversation_without_losing_turns(spark, dense_sample):
    rows = [(7, 3 * turn, "user", str(turn)) for turn in reversed(range(205))]
    parts = format_chats(spark.createDataFrame(rows, CHAT_SCHEMA), turns_per_part=20)
    parts = sorted(parts.collect(), key=lambda row: row.part)

    assert [len(row.spans) for row in parts] == [20] * 10 + [5]
    parsed_turns = TEMPLATE.read("".join(row.formatted for row in parts))
    assert [turn.text for turn in parsed_turns] == list(map(str, range(205)))
