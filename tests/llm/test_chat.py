"""Tests that chat training windows preserve their input turns. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from highground.llm.chat import (
    WindowLimits,
    compute_window_spans,
    format_conversations,
    compute_conversation_digests,
)
from highground.llm.chat_template import (
    CONTROL_PATTERN,
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render,
    unescape,
)
from highground.operators.staging import stage
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.plans import measured_work
from tests.worlds import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/s\n", "INST", "user"])
).map("".join)


def compute_expected_digests(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_escaping_prevents_turn_injection_via_role_or_text(turns):
    assert all(
        unescape(escape(text)) == text and not CONTROL_PATTERN.search(escape(text))
        for _, text in turns
    )
    assert (
        parse_turns("".join(part for turn in turns for part in render(*turn))) == turns
    )


def test_window_spans_repeat_history_within_limit_and_end_on_assistant_turn():
    token_counts = [3, 4, 2, 5, 2, 30, 1, 1]
    is_assistant = [False, True] * 4
    spans = compute_window_spans(
        token_counts, is_assistant, 0, 11, WindowLimits(history_tokens=4)
    )
    assert list(spans) == [(0, 0, 2), (1, 2, 4), (4, 4, 5), (5, 5, 6), (6, 6, 8)]


@pytest.mark.parametrize(
    "segment_turns", [1024, 16], ids=["one segment", "many segments"]
)
def test_windows_fit_token_limit_keep_system_turn_and_train_on_each_response_once(
    spark, byte_path, segment_turns
):
    rng = random.Random(1)
    limits = WindowLimits(300, 90, 2, segment_turns)
    input_turns = [
        (("user", "assistant")[n % 2], prose(n, rng.randint(1, 25))) for n in range(200)
    ]
    rows = [
        (1, 1000 * n, *turn)
        for n, turn in enumerate([("system", "Be brief."), *input_turns])
    ]
    windows_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), byte_path, limits
    )
    assert_same_rows(
        compute_conversation_digests(windows_df).drop("formatted_chars", "n_windows"),
        compute_expected_digests(rows),
    )

    tokenizer = Tokenizer.from_file(byte_path)
    n_seen = 0
    sorted_windows = windows_df.orderBy("segment", "window").collect()
    for window in sorted_windows:
        system_turn, *turns = parse_turns(window.text)
        n_history = max(window.n_repeated - 1, 0)
        assert (
            system_turn == ("system", "Be brief.")
            and turns == input_turns[n_seen - n_history :][: len(turns)]
        )
        assert n_history <= 2 and (n_history > 0) == (n_seen > 0)
        assert (
            window.n_tokens == len(tokenizer.encode(window.text).ids) <= 300
            and not window.over_budget
        )
        loss_texts = [window.text[start:end] for start, end in window.loss_spans]
        assert loss_texts == [
            text for role, text in turns[n_history:] if role == "assistant"
        ]
        n_seen += len(turns) - n_history
    assert n_seen == len(input_turns) and len(
        {window.segment for window in sorted_windows}
    ) == -(-len(rows) // segment_turns)


def test_edge_case_rows_round_trip_unchanged(spark, byte_path):
    rows = [
        (1, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]"])
    ]
    rows += [
        (None, None, None, None),
        (None, 0, "tool", "x"),
        (2, 0, "system", "alone"),
    ]
    rows += [
        (3, 0, "user", "hi"),
        (3, 1, "system", "late"),
        (3, 2**63 - 1, "user", "z"),
        (3, -(2**63), "user", "a"),
    ]
    rows += [(4, 1, "assistant", "again")] * 50 + [
        (4, 1, "user", "tie"),
        (4, None, "system", "first"),
    ]
    rows += [(5, 0, "user", "Go on."), (5, 1, "assistant", prose(5, 100_000))]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows), "segment", "use", "window", "rank", "low"
    )
    windows_df = format_conversations(
        turns_df, byte_path, WindowLimits(history_turns=0, segment_turns=3)
    )
    assert_same_rows(
        compute_conversation_digests(windows_df).drop("formatted_chars", "n_windows"),
        compute_expected_digests(rows),
    )
    assert_same_rows(
        windows_df.filter("over_budget").select("conv_id", "n_turns"), [(5, 1)]
    )


@pytest.mark.parametrize("conv_id", [1, None])
def test_segment_size_is_bounded_despite_turn_number_gaps_and_outliers(
    spark, byte_path, without_broadcasts, conv_id
):
    turn_numbers = [None, *range(100), *range(10**6, 10**6 + 100), 2**62]
    rows = [
        (conv_id, turn_number, ("user", "assistant")[n % 2], f"Turn {n}.")
        for n, turn_number in enumerate(turn_numbers)
    ]
    windows_df = stage(
        format_conversations(
            create_df(spark, TURNS_SCHEMA, rows),
            byte_path,
            WindowLimits(segment_turns=16),
        )
    )
    assert_same_rows(
        compute_conversation_digests(windows_df).drop("formatted_chars", "n_windows"),
        compute_expected_digests(rows),
    )
    sorted_windows = windows_df.orderBy("segment").collect()
    assert [window.segment for window in sorted_windows] == list(
        range(len(sorted_windows))
    )
    assert max(window.n_turns - window.n_repeated for window in sorted_windows) < 2 * 16
    assert all(window.n_repeated for window in sorted_windows[1:])


def test_digests_shuffle_windows_only_when_not_colocated(spark, byte_path, tmp_path):
    rows = [
        (conv_id, n, ("user", "assistant")[n % 2], prose(n, 20))
        for conv_id in range(10)
        for n in range(40)
    ]
    windows_df = stage(
        format_conversations(
            create_df(spark, TURNS_SCHEMA, rows), byte_path, WindowLimits(tokens=200)
        )
    )
    with measured_work(spark, tmp_path / "events") as metrics:
        colocated_digests = compute_conversation_digests(windows_df).collect()
    assert (
        metrics.rows_shuffled == 10
        and sum(row.n_windows for row in colocated_digests) == windows_df.count() > 100
    )
    assert sorted(row[:5] for row in colocated_digests) == sorted(
        compute_expected_digests(rows)
    )
    assert_same_rows(
        compute_conversation_digests(windows_df.repartition(5)), colocated_digests
    )
    for corrupted_df in (
        windows_df.filter("window != 3"),
        windows_df.filter("window < 3"),
        windows_df.union(windows_df).coalesce(1),
    ):
        assert sorted(compute_conversation_digests(corrupted_df).collect()) != sorted(
            colocated_digests
        )


def test_empty_input_returns_no_windows(spark, byte_path):
    assert compute_conversation_digests(
        format_conversations(create_df(spark, TURNS_SCHEMA, []), byte_path)
    ).isEmpty()
