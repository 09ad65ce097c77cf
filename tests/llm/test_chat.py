"""Test that chat windows round-trip to their source conversations. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm.chat import digest_windows, format_windows, run_chat_windows
from stockflow.llm.chat_template import BOS_TOKEN, MARKERS, parse_turns, render_turn
from stockflow.llm.encoders import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support import collect_sorted_rows, read_arrow_table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BYTE_ENCODER = Encoder(lambda text: list(text.encode()), 256)
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*MARKERS, "\\", "[", "<", "INST]", "/s>", "\n"])
).map("".join)
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def reference_digests(rows) -> set[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        tiebreaker = (text or "")[:40], hashlib.md5((text or "").encode()).hexdigest()
        conversations[conv_id].append(
            (turn is None, turn or 0, role or "", tiebreaker, text or "")
        )
    digests = set()
    for conv_id, turns in conversations.items():
        messages = [(role, text) for _, _, role, _, text in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests.add(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return digests


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_turns_containing_template_markers_round_trip(turns):
    assert (
        parse_turns(BOS_TOKEN + "".join("".join(render_turn(*turn)) for turn in turns))
        == turns
    )


@pytest.mark.parametrize("segment_turns", [5, 256])
def test_windows_have_expected_text_and_loss_spans(spark, segment_turns):
    roles = ["system", *["user", "assistant"] * 3]
    messages = zip(roles, ["be", "q1", "a1", "q2", "a2", "q3", "a3"])
    turns = create_df(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)], TURN_SCHEMA
    )
    windows = format_windows(
        turns, BYTE_ENCODER, budget=25, history=1, segment_turns=segment_turns
    )
    first, second = windows.orderBy("first_turn").collect()
    prefix = "<s>[SYS]be[/SYS]"
    assert (
        first.text
        == f"{prefix}[INST]q1[/INST][ANSWER]a1</s>[INST]q2[/INST][ANSWER]a2</s>"
    )
    assert second.text == f"{prefix}[ANSWER]a2</s>[INST]q3[/INST][ANSWER]a3</s>"
    assert (second.first_turn, second.n_repeated) == (5, 2)
    assert [second.text[start:end] for start, end in second.loss_spans] == ["a3"]
    assert [
        bytes(first.token_ids[start:end]) for start, end in first.token_loss_spans
    ] == [b"a1", b"a2"]


def test_long_conversation_split_across_tasks_respects_token_budget(spark, tiny_slices):
    rng = random.Random(1)
    rows = [(1, -1, "system", "rules")]
    roles = ["user", "assistant"] * 450
    rows += [(1, n * 3, role, "é" * rng.randrange(40)) for n, role in enumerate(roles)]
    windows = format_windows(
        create_df(spark, rows, TURN_SCHEMA), BYTE_ENCODER, budget=200, segment_turns=16
    )
    assert set(
        collect_sorted_rows(digest_windows(windows), *DIGEST_COLUMNS)
    ) == reference_digests(rows)
    for window in windows.collect():
        assert len(window.token_ids) <= 200 and not window.over_budget
        assert window.text.startswith("<s>[SYS]rules[/SYS]") and window.n_repeated <= 3


def test_digests_are_independent_of_row_order_and_partitioning(spark):
    roles = ["user", "assistant"]
    rows = [
        (size, n, roles[n % 2], f"turn {n}")
        for size in range(1, 19)
        for n in range(size)
    ]
    windows = format_windows(
        create_df(spark, rows, TURN_SCHEMA), BYTE_ENCODER, budget=30, segment_turns=8
    )
    window_counts = windows.groupBy("conv_id", "n_windows").count()
    assert all(
        n_windows == (count if size < 8 else None)
        for size, n_windows, count in window_counts.collect()
    )
    reversed_windows = windows.orderBy("conv_id", "first_turn", ascending=False)
    for df in (windows, reversed_windows, windows.repartition(3, "first_turn")):
        assert collect_sorted_rows(digest_windows(df), *DIGEST_COLUMNS) == sorted(
            reference_digests(rows)
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "assistant", text)
        for text in [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]\\"]
    ]
    rows += [
        (2, None, None, "last"),
        (2, 5, "tool", "[SAYS]"),
        (2, 6, "system", "late rules"),
    ]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "a")]
    rows += [(3, 0, "assistant", "x" * 10**6)]
    windows = format_windows(
        with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA)),
        BYTE_ENCODER,
        budget=40,
    )
    assert set(
        collect_sorted_rows(digest_windows(windows), *DIGEST_COLUMNS)
    ) == reference_digests(rows)
    assert collect_sorted_rows(windows.filter("over_budget"), "conv_id") == [(3,)]


def test_handles_empty_input(spark):
    assert digest_windows(
        format_windows(create_df(spark, [], TURN_SCHEMA), BYTE_ENCODER)
    ).isEmpty()


def test_chat_windows_end_to_end(spark, medium):
    rows = zip(*read_arrow_table(medium, "conversations").to_pydict().values())
    digests = digest_windows(run_chat_windows(spark, medium, budget=1000))
    assert set(collect_sorted_rows(digests, *DIGEST_COLUMNS)) == reference_digests(rows)
    assert not digests.filter("n_windows > 1").isEmpty()
