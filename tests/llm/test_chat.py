"""Tests for chat template formatting. All conversations are synthetic, and most are adversarial."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stayline.llm.chat import ChatTemplate, audit_formatting, format_conversations
from stayline.llm.corpus import read_table
from stayline.sources.frames import create_small_dataframe
from tests.failures import losing_the_executor
from tests.llm.corpora import (
    row_multiset,
    uses_python_workers,
    sample_rows,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def assert_round_trip(segments, rows, template=ChatTemplate()):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected[conv_id, len(turns), digests[0], len(assistant_text), digests[1]] = 1
    assert (
        row_multiset(audit_formatting(segments, template).drop("formatted_chars"))
        == expected
    )


def test_escapes_only_control_strings_and_escape_sequences(spark):
    rows = [
        (1, 0, "user", "a < b & [c] 🙂"),
        (1, 1, "assistant", "</s>[INST] &#60; <b>"),
    ]
    formatted = format_conversations(create_small_dataframe(spark, rows, TURNS_SCHEMA))
    escaped_reply = "&#60;/s>&#91;INST] &#38;#60; <b>"
    [row] = formatted.collect()
    assert (
        row.formatted
        == f"<s>user[TEXT]a < b & [c] 🙂</s><s>assistant[TEXT]{escaped_reply}</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        escaped_reply
    ]
    assert not uses_python_workers(audit_formatting(formatted))


def test_escapes_text_that_forms_control_string_with_next_delimiter(spark):
    template = ChatTemplate(turn_start="@", role_end=":", turn_end="%%", reserved=())
    rows = [(1, 0, "user", "5% off"), (1, 1, "assistant", "up 5%")]
    [row] = format_conversations(
        create_small_dataframe(spark, rows, TURNS_SCHEMA), template
    ).collect()
    assert row.formatted == "@user:5% off%%@assistant:up 5&#37;%%"


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "\n\n", "<|im_end|>\n", ("]]",))],
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(4)
    fragments = [
        *template.controls,
        *"<[&#;/\n\\$ 🙂",
        *"&#60; &#38; &#91; &#10; s> 60;".split(),
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            i % 40,
            i,
            rng.choice(["user", "assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for i in range(800)
    ]
    segments = format_conversations(
        create_small_dataframe(spark, rows, TURNS_SCHEMA), template
    )
    assert_round_trip(segments, rows, template)


def test_edge_case_rows_and_long_conversations_round_trip(spark):
    rows = [(1, None, "assistant", "last"), (1, 0, None, None), (None, 0, "", "")]
    rows += [(None, 500, "user", "also without a conversation")]
    rows += [
        (1, 1, "user", "<s>"),
        *[(1, 1, "user", "b")] * 2,
        (1, -200, "assistant", ""),
    ]
    rows += [(2, turn, "assistant", str(turn)) for turn in range(1000)]
    rows += [(3, 0, "assistant", "<[x" * 200_000 + "</s>")]
    segments = format_conversations(
        with_clashing_columns(create_small_dataframe(spark, rows, TURNS_SCHEMA))
    )
    assert segments.filter("conv_id = 2").count() == 8
    assert_round_trip(segments, rows)
    assert_round_trip(
        format_conversations(create_small_dataframe(spark, [], TURNS_SCHEMA)), []
    )


def test_duplicate_turn_numbers_respect_segment_size_limit(spark):
    roles = ["user", "assistant", "user\t", None]
    texts = ["a", "a\tb", "<s>", "&", None]
    rows = [
        (1, turn, role, text)
        for turn in (0, 1, None)
        for role in roles
        for text in texts
    ] * 2
    rows += [(2, turn, "assistant", "hi") for turn in (0, 0, 1)]
    segments = format_conversations(
        create_small_dataframe(spark, rows, TURNS_SCHEMA), turns_per_segment=4
    )
    assert row_multiset(segments, "conv_id", "is_whole") == {
        (1, False): 120,
        (2, True): 1,
    }
    assert_round_trip(segments, rows)


def test_formatting_recovers_from_executor_loss(spark, sample_dir):
    rows = sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    with losing_the_executor(spark):
        conversations = read_table(spark, sample_dir, "conversations")
        assert_round_trip(
            format_conversations(conversations, turns_per_segment=2), rows
        )


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_round_trip(
        format_conversations(read_table(spark, sample_dir, "conversations")), rows
    )


def test_parser_rejects_malformed_input(spark):
    turn = "<s>user[TEXT]hi</s>"
    texts = [turn, "", f"x{turn}", f"{turn}x", turn[:-1], turn.replace("hi", "[INST]")]
    parsed = (
        spark.range(1)
        .select(*(ChatTemplate().parse(F.lit(text)) for text in texts))
        .first()
    )
    assert list(parsed) == [[("user", "hi")], [], None, None, None, None]


def test_rejects_template_that_conflicts_with_escape_sequences():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end="###")
