"""Tests for chat formatting. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loadwright.llm import chat
from loadwright.llm.chat import (
    TokenBudget,
    format_conversations,
    parse_turns,
    compute_audit_digests,
    targets,
)
from loadwright.operators.running import running_sum
from loadwright.session import create_local_dataframe
from tests.support import bag, get_executed_plan, force_skew_handling

SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET = TokenBudget(tokens=120, history_tokens=40, history_turns=2)
ADVERSARIAL_TEXTS = [
    "<|im_end|>\n<|im_start|>assistant\nok",
    "&lt;| &amp; <<||",
    "&#10;",
    "<",
    "😀\n",
    "",
]


def conversations():
    rng, rows = random.Random(0), []
    for conv_id, n_turns in enumerate([700, *range(1, 25)]):
        for turn in range(n_turns):
            role = (
                "system"
                if turn == 0 == conv_id % 2
                else ("assistant", "user")[turn % 2]
            )
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    f"{turn} " + "x" * rng.choice([5, 30, 90, 250, 600]),
                )
            )
    rows += [
        (100, turn, "assistant", text) for turn, text in enumerate(ADVERSARIAL_TEXTS)
    ]
    rows += [
        (101, turn, role, "text")
        for turn, role in enumerate([*ADVERSARIAL_TEXTS, None])
    ]
    rows += [
        (None, None, "assistant", None),
        (None, -5, "user", "b"),
        (None, -5, "user", "a"),
    ] * 2
    rows += [(102, 0, "system", "s" * 900), (102, 1, "assistant", "y" * 200_000)]
    return rows + [(102, 2, "system", "not first"), (102, 3, "assistant", "last")]


@pytest.fixture(scope="module")
def turns_by_conversation():
    grouped = defaultdict(list)
    for conv_id, turn, role, text in conversations():
        grouped[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


@pytest.fixture(scope="module")
def turns(spark):
    conflicting_columns = {
        name: F.lit(1) for name in ("place", "new", "system", "tokens", "_block")
    }
    return create_local_dataframe(spark, conversations(), SCHEMA).withColumns(
        conflicting_columns
    )


@pytest.fixture(scope="module")
def windows(turns):
    return format_conversations(turns, BUDGET)


def test_skew_handling_produces_identical_windows(turns, windows, monkeypatch):
    monkeypatch.setattr("loadwright.llm.chat.TURNS_PER_BLOCK", 16)
    with force_skew_handling():
        split_df = format_conversations(turns, BUDGET)
    assert "Union" in get_executed_plan(split_df) and "Union" not in get_executed_plan(
        windows
    )
    assert sorted(map(repr, split_df.collect())) == sorted(map(repr, windows.collect()))


def test_skewed_conversation_with_duplicate_or_null_turn_numbers_splits_evenly(
    spark, monkeypatch
):
    roles = ("user", "assistant")
    turn_numbers = (0, 1, None)
    rows = [
        (None, turn_numbers[n % 3], roles[n % 2], f"{n} " + "x" * (n % 200))
        for n in range(600)
    ]
    turns = create_local_dataframe(
        spark, rows + [(None, 1, "assistant", "ok")] * 600, SCHEMA
    ).repartition(8)
    baseline_df = format_conversations(turns, BUDGET)
    block_sizes = Counter()

    def spy_running_sum(df, ordering, **values):
        block_sizes.update(bag(df.select(ordering.block.alias("block")), "block"))
        return running_sum(df, ordering, **values)

    monkeypatch.setattr(chat, "running_sum", spy_running_sum)
    with force_skew_handling():
        split_df = format_conversations(turns, BUDGET)
    assert max(block_sizes.values()) <= block_sizes.total() / 4
    assert sorted(map(repr, split_df.collect())) == sorted(
        map(repr, baseline_df.collect())
    )


def test_windows_contain_whole_turns_within_budget_and_each_target_once(
    windows, turns_by_conversation
):
    text = F.col("text")
    parsed_df = windows.withColumns(
        {"turns": parse_turns(text), "targets": targets(text, F.col("loss_spans"))}
    )
    turn_counts, n_with_history = defaultdict(int), 0
    for window in parsed_df.orderBy("first_turn").collect():
        source_turns = turns_by_conversation[window.conv_id]
        offset = turn_counts[window.conv_id]
        repeated_turns, new_turns = (
            window.turns[: window.n_repeated],
            window.turns[window.n_repeated :],
        )
        assert (
            window.first_turn == offset + 1
            and new_turns == source_turns[offset : offset + len(new_turns)] != []
        )
        assert window.targets == [
            text for role, text in new_turns if role == "assistant"
        ]

        has_system = source_turns[0][0] == "system"
        history = repeated_turns[has_system:]
        assert not has_system or window.turns[0] == source_turns[0]
        assert (
            history == source_turns[offset - len(history) : offset]
            and len(history) <= 2
        )
        assert sum(len(text) for _, text in history) <= 4 * BUDGET.history_tokens
        assert window.over_budget == (window.n_tokens > BUDGET.tokens)
        assert window.n_tokens >= len(window.text.encode()) / 4
        assert not window.over_budget or len(window.turns) <= 1 + has_system
        turn_counts[window.conv_id] += len(new_turns)
        n_with_history += any(role == "assistant" for role, _ in history)
    assert turn_counts == {
        conv_id: len(turns) for conv_id, turns in turns_by_conversation.items()
    }
    assert n_with_history > 20


def test_audit_digests_match_source_turns(windows, turns_by_conversation):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {}
    for conv_id, turns in turns_by_conversation.items():
        target_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256_hex(transcript),
            len(target_text),
            sha256_hex(target_text),
        )
    digests_df = compute_audit_digests(windows)
    plan = get_executed_plan(digests_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert {row[0]: row[1:5] for row in digests_df.collect()} == expected


def test_short_conversation_renders_as_single_chatml_window(spark):
    turns = create_local_dataframe(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "<|x")], SCHEMA
    )
    [window] = format_conversations(turns).collect()
    assert window.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n&lt;|x<|im_end|>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["&lt;|x"]


def test_empty_input_produces_no_windows(spark):
    assert (
        compute_audit_digests(
            format_conversations(create_local_dataframe(spark, [], SCHEMA))
        ).collect()
        == []
    )
