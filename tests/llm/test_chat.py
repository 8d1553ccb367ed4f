"""All conversations here are made up for the tests."""

from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest

from kilotrace.llm.chat import (
    DEFAULT_TEMPLATE,
    digest_conversations,
    format_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, table

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("loss_on_turn_end", [False, True])
def test_formats_segments_with_loss_flags(spark, loss_on_turn_end):
    turns = table(
        spark, [(1, 7, "assistant", "Hi<|im_end|>"), (1, 2, "user", "Hello")], SCHEMA
    )

    segments = format_conversations(
        turns, replace(DEFAULT_TEMPLATE, loss_on_turn_end=loss_on_turn_end)
    )

    assert sorted(segments.select("segment", "text", "loss").collect()) == [
        (0, "<|im_start|>user\n", False),
        (1, "Hello", False),
        (2, "<|im_end|>\n", False),
        (3, "<|im_start|>assistant\n", False),
        (4, "Hi␛2", True),
        (5, "<|im_end|>\n", loss_on_turn_end),
    ]


def test_state_machine_flags_invalid_role_transitions(spark):
    cases = {
        ("system", "user", "assistant", "tool", "assistant"): [],
        ("assistant",): [0],
        ("user", "user", "assistant"): [1],
        ("user", "assistant", "user"): [2],
        ("user", "assistant", "system", "user", "assistant"): [2],
        ("user", None, "assistant"): [1, 2],
    }
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]

    invalid_segments = format_conversations(table(spark, rows, SCHEMA)).filter(
        "NOT legal"
    )

    actual = invalid_segments.selectExpr("conv_id", "segment div 3").distinct()
    assert sorted(actual.collect()) == [
        (conv_id, turn)
        for conv_id, turns in enumerate(cases.values())
        for turn in turns
    ]


def test_text_round_trips_when_conversation_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    fragments = ["␛", "0", "2", "<|im_", "end|>", "<|im_start|>", "\n"]
    texts = (
        ["".join(parts) for parts in product(fragments, repeat=4)]
        + EDGE_CASE_TEXTS
        + ["long " * 200_000]
    )
    turns = [(("user", "assistant")[turn % 2], text) for turn, text in enumerate(texts)]
    segments = format_conversations(
        table(
            spark, [(5, turn, *pair) for turn, pair in enumerate(turns)][::-1], SCHEMA
        )
    )

    (actual,) = digest_conversations(segments).collect()

    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
    formatted_length = segments.selectExpr("sum(length(text))").first()[0]
    assert actual == (
        5,
        len(turns),
        digest(transcript),
        len(loss_text),
        digest(loss_text),
        formatted_length,
        True,
    )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [(None, None, "user", "z"), (None, 1, "a\nb", None), (None, 1, None, "y")]
    rows += [(None, 0, "assistant", "x")] * 2

    (actual,) = digest_conversations(
        format_conversations(table(spark, rows, SCHEMA))
    ).collect()

    assert actual[:5] == (
        None,
        5,
        digest("assistant\nx\nassistant\nx\n\ny\na\nb\n\nuser\nz\n"),
        2,
        digest("xx"),
    )
    assert not actual.valid


def test_handles_empty_input(spark):
    assert (
        digest_conversations(format_conversations(table(spark, [], SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize(
    "change",
    [{"escape": "|"}, {"turn_end": "###"}, {"turn_start": ""}, {"escape": "1"}],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_TEMPLATE, **change)
