"""Tests for chat log deduplication and rendering. All conversations are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from orderlens.llm.chat import ChatTemplate, format_chats
from tests.llm.corpus import LONG_TEXT, table, with_conflicting_columns
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_message_rows(conv_id, messages, first=0, step=1):
    return [
        (conv_id, first + step * index, *message)
        for index, message in enumerate(messages)
    ]


def extract_messages(result):
    """Return each conversation's messages, sliced from its rendered parts by span offsets."""
    chats = defaultdict(list)
    for conv_id, _, text, spans in sorted(
        collect_rows(result, "conv_id", "part", "text", "spans")
    ):
        chats[conv_id] += [(role, text[start:end]) for role, start, end in spans]
    return chats


@pytest.mark.parametrize("turns_per_part", [1024, 2, 1])
def test_removes_duplicate_and_prefix_conversations_for_any_turn_numbering(
    spark, turns_per_part
):
    rng = random.Random(3)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "olá 🙂")]
    chats = [rng.choices(messages, [6, 2, 1], k=rng.randint(1, 6)) for _ in range(200)]
    turns = [
        t
        for n, chat in enumerate(chats)
        for t in make_message_rows(n, chat, n % 5 - 3, n % 3 + 1)
    ]
    result_df = format_chats(
        table(spark, turns, "conversations"), turns_per_part=turns_per_part
    )

    prefixes = [chat[:length] for chat in chats for length in range(len(chat))]
    expected = {chats.index(chat): chat for chat in chats if chat not in prefixes}
    rows = result_df.toArrow()
    assert extract_messages(rows) == expected and 10 < len(expected) < 100
    expected_counts = {
        (n, len(chat), chats.count(chat)) for n, chat in expected.items()
    }
    assert set(collect_rows(rows, "conv_id", "n_turns", "n_copies")) == expected_counts


def test_applies_template_to_every_message(spark):
    turns_df = table(
        spark,
        make_message_rows(1, [("user", "a"), ("assistant", "b")]),
        "conversations",
    )
    chatml = "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert collect_rows(format_chats(turns_df), "text") == [(chatml,)]
    plain_df = format_chats(turns_df, ChatTemplate("", ": ", "|"))
    spans = [("user", 6, 7), ("assistant", 19, 20)]
    assert collect_rows(plain_df, "text", "spans") == [("user: a|assistant: b|", spans)]


def test_handles_nulls_tied_turns_and_duplicate_rows(spark):
    turns = (
        make_message_rows(1, [("user", "a")]) * 3
        + make_message_rows(2, [("user", "a"), (None, None)]) * 2
    )
    turns += [
        (3, 0, "user", LONG_TEXT),
        (3, None, "system", ""),
        (None, 0, "user", "lost"),
    ]
    turns += [(conv_id, 0, "user", text) for conv_id in (4, 5) for text in "yz"]
    turns += [(6, 0, "us", "era")]
    result_df = format_chats(
        with_conflicting_columns(table(spark, turns, "conversations"), "part", "digest")
    )
    chats = extract_messages(result_df)
    assert Counter(chats.pop(4)) == {("user", "y"): 1, ("user", "z"): 1}
    assert chats == {
        2: [("user", "a"), ("unknown", "")],
        3: [("user", LONG_TEXT), ("system", "")],
        6: [("us", "era")],
    }


def test_fills_parts_to_size_limit_with_null_or_sparse_turn_numbers(spark):
    null_turns = [(1, None, "user", str(i)) for i in range(250)]
    timestamp_turns = make_message_rows(
        2, [("user", "hi")] * 3, first=1_700_000_000, step=86_400
    )
    result_df = format_chats(
        table(spark, null_turns + timestamp_turns, "conversations"), turns_per_part=100
    )
    part_sizes = collect_rows(result_df.selectExpr("conv_id", "part", "size(spans)"))
    assert sorted(part_sizes) == [(1, 0, 100), (1, 1, 100), (1, 2, 50), (2, 0, 3)]


def test_deduplicates_conversations_when_duplicate_rows_exceed_part_size(spark):
    messages = [("user", "a"), ("assistant", "b")]
    turns = (
        make_message_rows(1, messages) * 50
        + make_message_rows(2, messages)
        + make_message_rows(3, messages[:1]) * 50
    )
    turns += make_message_rows(4, messages[::-1])
    result_df = format_chats(table(spark, turns, "conversations"), turns_per_part=4)
    actual = sorted(collect_rows(result_df, "conv_id", "part", "n_turns", "n_copies"))
    assert actual == [(1, 0, 2, 2), (4, 0, 2, 1)]
