"""Format conversations as training windows that fit a token budget."""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockflow.llm.chat_template import (
    ASSISTANT,
    BOS_TOKEN,
    MARKERS,
    SYSTEM,
    parse_turns,
    render_turn,
    unescape,
)
from stockflow.llm.corpus import limit_arrow_batch_bytes, read_corpus, text_or_empty
from stockflow.llm.encoders import Encoder, load_encoder
from stockflow.operators.running import previous_non_null, running, total

TOKEN_BUDGET = 2048
HISTORY_TURNS = 2
SEGMENT_TURNS = 256

_ROWS_PER_BATCH = 256
# Sort keys are sampled and broadcast, so they hold only a prefix and a hash of the text.
_TIEBREAK_CHARS = 40
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_WINDOWS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
        "token_ids": pa.list_(pa.int32()),
        "token_loss_spans": _SPANS_TYPE,
        "over_budget": pa.bool_(),
        "n_windows": pa.int32(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_DIGEST_INPUT_COLUMNS = [
    "conv_id",
    "first_turn",
    "n_repeated",
    "text",
    "loss_spans",
    "n_windows",
]
# Each row is either an unprocessed window or the digest of a complete conversation.
_PARTIAL_DIGEST_SCHEMA = pa.schema(
    [
        *map(_WINDOWS_SCHEMA.field, _DIGEST_INPUT_COLUMNS),
        ("digest", pa.struct(_DIGESTS_SCHEMA)),
    ]
)


class _Turn(NamedTuple):
    """A rendered turn, with the token IDs of each of its parts."""

    role: str
    parts: list[str]
    tokens: list[list[int]]

    @property
    def size(self) -> int:
        return sum(map(len, self.tokens))


def format_windows(
    turns: DataFrame,
    encoder: Encoder,
    budget: int = TOKEN_BUDGET,
    history: int = HISTORY_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) into windows within a token `budget`.

    Each turn is new in exactly one window, and windows end on an assistant turn where possible. A
    window starts with `n_repeated` context turns: the active system turn and as many of the last
    `history` turns as fit. The loss mask covers only the text of new assistant turns.

    Each output row has `conv_id`, the zero-based index `first_turn`, `text`, `token_ids`, and the
    loss mask as both `loss_spans` (code points) and `token_loss_spans`. Special token IDs start
    after the vocabulary. Turns are never truncated: if one does not fit even with only the system
    turn as context, its window is flagged `over_budget`. Long conversations are distributed across
    tasks in segments of `segment_turns` turns, and each segment starts a new window. `n_windows` is
    the window count for conversations shorter than `segment_turns`, and null otherwise.

    Null text and roles are treated as empty strings. Null turn numbers sort last. Turns with the
    same number are all kept, including duplicate rows, and are ordered by role, text prefix and the
    text's MD5. Rows with a null `conv_id` form one conversation. Other columns are ignored. Empty
    input produces no rows.
    """
    if not 0 <= history <= segment_turns:
        raise ValueError("history must be from 0 to segment_turns")
    limit_arrow_batch_bytes(turns.sparkSession)
    special_token_ids = {
        marker: encoder.size + index for index, marker in enumerate(MARKERS)
    }

    def encode_turn(role: str, parts: list[str]) -> _Turn:
        tokens = [
            [special_token_ids[p]] if p in special_token_ids else encoder.encode(p)
            for p in parts
        ]
        return _Turn(role, parts, tokens)

    def iter_segment_windows(segment: dict) -> Iterator[dict]:
        rows = segment["turns"]
        num_context = sum(row["place"] < segment["first_turn"] for row in rows)
        messages = [(row["role"], row["text"]) for row in rows]
        if (system_prompt := rows[0]["system"]) is not None:
            messages, num_context = [
                (SYSTEM, system_prompt),
                *messages,
            ], num_context + 1
        encoded_turns = [
            encode_turn(role, render_turn(role, text)) for role, text in messages
        ]
        bos = encode_turn("", [BOS_TOKEN])
        spans = list(
            _iter_window_spans(encoded_turns, num_context, budget - bos.size, history)
        )
        is_full_conversation = segment["first_turn"] == 0 and len(rows) < segment_turns
        for context, start, stop in spans:
            window = _build_window([bos, *context], encoded_turns[start:stop])
            yield window | {
                "conv_id": segment["conv_id"],
                "first_turn": segment["first_turn"] + start - num_context,
                "n_repeated": len(context),
                "over_budget": len(window["token_ids"]) > budget,
                "n_windows": len(spans) if is_full_conversation else None,
            }

    def format_partition(segments: Iterator[dict]) -> Iterator[dict]:
        return chain.from_iterable(map(iter_segment_windows, segments))

    return _map_rows(
        _split_into_segments(turns, history, segment_turns),
        format_partition,
        _WINDOWS_SCHEMA,
    )


def digest_windows(windows: DataFrame) -> DataFrame:
    """Compute an audit digest of each conversation from the text and loss masks of its windows.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each turn's role and text, each followed by a
    newline), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans),
    `formatted_chars` and `n_windows`.

    A conversation whose windows are contiguous within a partition is digested map-side, before the
    shuffle. Hashing is sequential, so the windows of any other conversation are streamed through a
    single task in small batches.
    """

    def compute_partial_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, expected_count), group in groupby(
            rows, itemgetter("conv_id", "n_windows")
        ):
            buffered = sorted(
                islice(group, expected_count or 0), key=itemgetter("first_turn")
            )
            if len(buffered) == expected_count:
                yield {
                    "conv_id": conv_id,
                    "digest": _digest_conversation(conv_id, buffered),
                }
            else:
                yield from chain(buffered, group)

    def finalize_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, digest), group in groupby(rows, itemgetter("conv_id", "digest")):
            yield digest or _digest_conversation(conv_id, group)

    partial_df = _map_rows(
        windows.select(_DIGEST_INPUT_COLUMNS),
        compute_partial_digests,
        _PARTIAL_DIGEST_SCHEMA,
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_rows(sorted_df, finalize_digests, _DIGESTS_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target_text = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target_text.encode())
            counts["loss_chars"] += len(target_text)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | digests


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through `transform`, converting from Arrow in small batches."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(iter_rows, batches))
        for chunk in batched(transform(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return df.mapInArrow(transform_partition, from_arrow_schema(schema))


def _split_into_segments(
    turns: DataFrame, history: int, segment_turns: int
) -> DataFrame:
    """Group turns into one row per segment (`conv_id`, `first_turn`), with `history` preceding turns.

    The first element of `turns` also carries the most recent earlier system prompt in `system`.
    """
    text = text_or_empty()
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.struct(F.left(text, F.lit(_TIEBREAK_CHARS)), F.md5(text)).alias("tie"),
    )
    ordered = running(
        normalized,
        ["conv_id"],
        ["unnumbered", "turn", "role", "tie"],
        so_far=total(F.lit(1)),
        system=previous_non_null(F.when(F.col("role") == SYSTEM, F.col("text"))),
    )
    turn_index = F.col("so_far") - 1
    segment_start, lookahead_start = (
        index - index % segment_turns for index in (turn_index, turn_index + history)
    )
    system_prompt = F.when((turn_index + history) % segment_turns == 0, F.col("system"))
    turn = F.struct(
        turn_index.alias("place"), "role", "text", system_prompt.alias("system")
    )
    return (
        ordered.withColumn(
            "first_turn",
            F.explode(F.array_distinct(F.array(segment_start, lookahead_start))),
        )
        .groupBy("conv_id", "first_turn")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )


def _iter_window_spans(
    turns: list[_Turn], start: int, budget: int, history: int
) -> Iterator[tuple[list[_Turn], int, int]]:
    """Yield each window's context turns and the index range of its new turns, from `start` onward."""
    token_offsets = [0, *accumulate(turn.size for turn in turns)]
    system_indices = [index for index, turn in enumerate(turns) if turn.role == SYSTEM]
    while start < len(turns):
        system_index = max(
            (index for index in system_indices if index <= start), default=-1
        )
        system_context = [turns[system_index]] if 0 <= system_index < start else []
        remaining_budget = budget - sum(turn.size for turn in system_context)
        min_context_start = bisect_left(
            token_offsets, token_offsets[start + 1] - remaining_budget
        )
        context_start = min(
            max(start - history, system_index + 1, min_context_start), start
        )
        stop = max(
            bisect_right(token_offsets, token_offsets[context_start] + remaining_budget)
            - 1,
            start + 1,
        )
        if stop < len(turns):
            assistant_ends = (
                index + 1
                for index in range(start, stop)
                if turns[index].role == ASSISTANT
            )
            stop = max(assistant_ends, default=stop)
        yield system_context + turns[context_start:start], start, stop
        start = stop


def _build_window(context: list[_Turn], new_turns: list[_Turn]) -> dict:
    """Build a window's text and token IDs, with the loss spans for each."""
    turns = [*context, *new_turns]
    parts = [part for turn in turns for part in turn.parts]
    tokens = [part_tokens for turn in turns for part_tokens in turn.tokens]
    turn_ends = list(accumulate(len(turn.parts) for turn in turns))[len(context) :]
    target_indices = [
        end - 2 for end, turn in zip(turn_ends, new_turns) if turn.role == ASSISTANT
    ]

    def get_loss_spans(sequences: list) -> list[tuple[int, int]]:
        offsets = [0, *accumulate(map(len, sequences))]
        return [(offsets[index], offsets[index + 1]) for index in target_indices]

    return {
        "text": "".join(parts),
        "loss_spans": get_loss_spans(parts),
        "token_ids": [token for part_tokens in tokens for token in part_tokens],
        "token_loss_spans": get_loss_spans(tokens),
    }


def run_chat_windows(
    spark: SparkSession,
    source: str,
    vocabulary: str | None = None,
    budget: int = TOKEN_BUDGET,
    history: int = HISTORY_TURNS,
) -> DataFrame:
    """Convert all conversations into training windows with loss masks."""
    turns = read_corpus(spark, source, "conversations")
    return format_windows(turns, load_encoder(spark, vocabulary), budget, history)
