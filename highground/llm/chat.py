"""Split conversations into training windows that fit a token budget.

A window holds the conversation's system turn, a short history, and as many new turns as fit. The loss mask covers
only assistant text in the new turns, so each response is trained on once, however often it is repeated as history.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from highground.functions.sql import named_exprs
from highground.llm.arrays import slice_batches
from highground.llm.chat_template import parse_turns, render, unescape
from highground.llm.tokenizing import BroadcastTokenizer
from highground.operators.ranking import (
    first_per_key,
    top_k_per_key,
    with_running_total,
)
from highground.operators.staging import prepare_lookup

Batches = Iterator[pa.RecordBatch]

WINDOW_SCHEMA = (
    "conv_id bigint, segment bigint, window bigint, n_windows bigint, text string, "
    "loss_spans array<struct<start: int, end: int>>, n_turns int, n_repeated int, n_tokens bigint, over_budget boolean"
)
SUMMARY_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)
TURN_SORT_COLUMNS = ("turn", "role", "text")
# Values of the ``use`` column, in the order a task reads them: copied system turn, copied history, new turn.
RETAINED, HISTORY, NEW = range(3)


@dataclass(frozen=True)
class WindowLimits:
    """Size limits for training windows.

    Attributes:
        tokens: Maximum number of tokens in a window, including markers.
        history_tokens, history_turns: Maximum history repeated from just before a window's new turns.
        segment_turns: Longer conversations are split into segments of about this many turns to run in parallel.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    segment_turns: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.segment_turns) < 1
            or min(self.history_tokens, self.history_turns) < 0
        ):
            raise ValueError(
                "a window and a segment need room, and history can't be negative"
            )


class _Turn(NamedTuple):
    segment: tuple[int | None, int | None]
    use: int
    role: str
    parts: tuple[str, str, str]
    n_tokens: int


def format_conversations(
    turns: DataFrame, tokenizer_path: str, limits: WindowLimits = WindowLimits()
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    The first turn is the system turn if it has that role. Turns are never truncated: one that doesn't fit alongside
    the system turn gets a window flagged ``over_budget``. A null role or text is treated as empty, null turn numbers
    sort first, and a null ``conv_id`` is treated as a regular conversation. Rows with the same turn number are all
    kept, ordered by role and text. Other columns are ignored, and empty input yields no windows.

    Returns:
        ``conv_id``; ``segment`` and ``window``, which order the conversation's windows; the window count
        ``n_windows``, which is null if the conversation is long enough to be segmented; the formatted ``text``;
        ``loss_spans`` as half-open code point ranges; ``n_turns``, of which the first ``n_repeated`` appeared in an
        earlier window; ``n_tokens`` and ``over_budget``.
    """
    tokenizer = BroadcastTokenizer(turns.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(WINDOW_SCHEMA))

    def generate_window_rows(batches: Batches) -> Iterator[tuple]:
        for (conv_id, segment), segment_turns in groupby(
            _render_turns(batches, tokenizer), attrgetter("segment")
        ):
            windows, n_windows = _generate_windows(segment_turns, limits), None
            if segment is None:
                windows = list(windows)
                segment, n_windows = 0, len(windows)
            yield from (
                (conv_id, segment, index, n_windows, *window)
                for index, window in enumerate(windows)
            )

    turns = turns.selectExpr(
        "CAST(conv_id AS BIGINT)",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    partitioned = _assign_segments(turns, limits).repartition("conv_id", "segment")
    sorted_turns = partitioned.sortWithinPartitions(
        "conv_id", "segment", "use", *TURN_SORT_COLUMNS
    )
    return sorted_turns.mapInArrow(
        lambda batches: _to_record_batches(generate_window_rows(batches), schema),
        WINDOW_SCHEMA,
    )


def compute_window_spans(
    token_counts: Sequence[int],
    is_assistant: Sequence[bool],
    first_new: int,
    available_tokens: int,
    limits: WindowLimits,
) -> Iterator[tuple[int, int, int]]:
    """Yield the turn indices of each window: start of history, start of new turns, and exclusive end.

    Both bounds are found by binary search over the prefix sums of ``token_counts``. Where possible, a window ends
    on an assistant turn, so that a prompt stays with its response.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    new_start = first_new
    while new_start < len(token_counts):
        history_budget = min(
            limits.history_tokens, available_tokens - token_counts[new_start]
        )
        start = min(
            max(
                bisect_left(prefix_sums, prefix_sums[new_start] - history_budget),
                new_start - limits.history_turns,
            ),
            new_start,
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[start] + available_tokens) - 1,
            new_start + 1,
        )
        if end < len(token_counts):
            end = next(
                (
                    candidate
                    for candidate in range(end, new_start, -1)
                    if is_assistant[candidate - 1]
                ),
                end,
            )
        yield start, new_start, end
        new_start = end


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute digests of each conversation's windows, to verify that nothing was lost, duplicated or modified.

    A conversation whose windows are all contiguous is hashed map-side. Only the windows of the others are shuffled.
    Hashing is order-dependent, so each of those streams through a single task, one window at a time. A conversation
    that is duplicated in full may produce two rows.

    Returns:
        ``conv_id``; ``n_turns`` and ``turns_sha256``, over the role, newline, text and newline of each turn;
        ``loss_chars`` and ``loss_sha256`` of all unescaped text under the loss mask; ``formatted_chars`` and
        ``n_windows``.
    """
    projected = windows.select(
        "conv_id", "segment", "window", "n_windows", "text", "loss_spans", "n_repeated"
    )
    summary_schema = StructType.fromDDL(SUMMARY_SCHEMA)
    partial_schema = StructType(
        [StructField(field.name, field.dataType) for field in projected.schema]
    ).add("summary", summary_schema)
    summary_arrow_schema = to_arrow_schema(summary_schema)
    partial_arrow_schema = to_arrow_schema(partial_schema)

    def summarise_complete_conversations(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            rows = []
            for conv_id, group in groupby(batch.to_pylist(), itemgetter("conv_id")):
                group = list(group)
                if all(
                    (row["window"], row["n_windows"]) == (index, len(group))
                    for index, row in enumerate(group)
                ):
                    group = [
                        {
                            "conv_id": conv_id,
                            "summary": (conv_id, *_summarise_windows(group)),
                        }
                    ]
                rows += group
            yield pa.RecordBatch.from_pylist(rows, partial_arrow_schema)

    def finalise_summaries(batches: Batches) -> Iterator[tuple]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "text")
        )
        for (conv_id, summary), group in groupby(
            rows, itemgetter("conv_id", "summary")
        ):
            if summary:
                yield from (tuple(summary.values()) for _ in group)
            else:
                yield conv_id, *_summarise_windows(group)

    partials = projected.mapInArrow(summarise_complete_conversations, partial_schema)
    sorted_partials = partials.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "window"
    )
    return sorted_partials.mapInArrow(
        lambda batches: _to_record_batches(
            finalise_summaries(batches), summary_arrow_schema
        ),
        summary_schema,
    )


def _assign_segments(turns: DataFrame, limits: WindowLimits) -> DataFrame:
    """Assign a ``segment`` to each turn of a long conversation, and copy its system turn and history to later segments."""
    turns = turns.withColumn(
        "stretch",
        F.expr(f"struct(conv_id, floor(turn / {limits.segment_turns}) AS number)"),
    )
    segments = prepare_lookup(_segment_long_conversations(turns, limits.segment_turns))

    def route_to_segment(df: DataFrame, segment_expr: str, use: int) -> DataFrame:
        return df.selectExpr(
            "conv_id", *TURN_SORT_COLUMNS, f"{segment_expr} AS segment", f"{use} AS use"
        )

    segmented_turns = turns.join(segments, "stretch")
    system_turns = first_per_key(segmented_turns, ["conv_id"], TURN_SORT_COLUMNS).where(
        "role = 'system'"
    )
    latest_turns = top_k_per_key(
        segmented_turns,
        ["conv_id", "segment"],
        [f"{name} DESC" for name in TURN_SORT_COLUMNS],
        limits.history_turns,
    )
    return (
        route_to_segment(turns.join(segments, "stretch", "left"), "segment", NEW)
        .unionByName(
            route_to_segment(
                system_turns, "explode(sequence(1, most_segments))", RETAINED
            )
        )
        .unionByName(
            route_to_segment(
                latest_turns.where("role != 'system'"), "segment + 1", HISTORY
            )
        )
    )


def _segment_long_conversations(turns: DataFrame, segment_size: int) -> DataFrame:
    """Map each ``stretch`` (a bucket of turn numbers) to a ``segment``, for conversations over ``segment_size`` turns.

    The segment is derived from the count of preceding turns, so gaps and outliers in the turn numbers cause neither
    skewed nor empty segments. For the same reason, tied turns count only up to ``segment_size``.
    """
    bucket_counts = (
        turns.groupBy("stretch")
        .count()
        .withColumn("conversation", F.struct("stretch.conv_id"))
    )
    agg_exprs = named_exprs(
        most_segments=f"ceil(sum(count) / {segment_size})",
        low="min(stretch.number)",
        high="max(stretch.number)",
    )
    long_conversations = prepare_lookup(
        bucket_counts.groupBy("conversation").agg(*agg_exprs).where("most_segments > 1")
    )
    partition_expr = "coalesce(floor((double(stretch.number) - low) / (double(high) - low + 1) * sqrt(most_segments)), 0)"
    long_buckets = bucket_counts.join(long_conversations, "conversation").withColumn(
        "part", F.expr(partition_expr)
    )
    running_totals = with_running_total(
        long_buckets,
        ["conversation"],
        ["part"],
        ["stretch.number"],
        f"least(count, {segment_size})",
    )
    return running_totals.selectExpr(
        "stretch", f"before DIV {segment_size} AS segment", "most_segments"
    )


def _render_turns(batches: Batches, tokenizer: BroadcastTokenizer) -> Iterator[_Turn]:
    for batch in slice_batches(batches, "text"):
        columns = batch.to_pydict()
        parts = list(map(render, columns["role"], columns["text"]))
        _, offsets = tokenizer.encode_texts(pa.array(map("".join, parts), pa.string()))
        segment_keys = zip(columns["conv_id"], columns["segment"])
        yield from map(
            _Turn,
            segment_keys,
            columns["use"],
            columns["role"],
            parts,
            np.diff(offsets).tolist(),
        )


def _generate_windows(turns: Iterator[_Turn], limits: WindowLimits) -> Iterator[tuple]:
    """Yield the windows of one segment. Turns are read in chunks, since tied turn numbers can make a segment large."""
    first_turn = next(turns)
    is_system = first_turn.use == RETAINED or (
        first_turn.role == "system" and not first_turn.segment[1]
    )
    system_turns, turns = (
        ([first_turn], turns) if is_system else ([], chain([first_turn], turns))
    )
    available_tokens = limits.tokens - sum(turn.n_tokens for turn in system_turns)
    system_is_new = is_system and first_turn.use == NEW
    history: list[_Turn] = []
    while chunk := list(islice(turns, 2 * limits.segment_turns)):
        first_new = len(history) + sum(turn.use == HISTORY for turn in chunk)
        chunk = history + chunk
        token_counts = [turn.n_tokens for turn in chunk]
        is_assistant = [turn.role == "assistant" for turn in chunk]
        for start, new_start, end in compute_window_spans(
            token_counts, is_assistant, first_new, available_tokens, limits
        ):
            yield _build_window(
                system_turns + chunk[start:end],
                0 if system_is_new else len(system_turns) + new_start - start,
                limits,
            )
            system_is_new = False
        history = chunk[max(len(chunk) - limits.history_turns, 0) :]
    if system_is_new:
        yield _build_window(system_turns, 0, limits)


def _build_window(turns: list[_Turn], n_repeated: int, limits: WindowLimits) -> tuple:
    parts = [part for turn in turns for part in turn.parts]
    end_offsets = list(accumulate(map(len, parts)))
    loss_spans = [
        {"start": end_offsets[3 * index], "end": end_offsets[3 * index + 1]}
        for index, turn in enumerate(turns)
        if index >= n_repeated and turn.role == "assistant"
    ]
    n_tokens = sum(turn.n_tokens for turn in turns)
    return (
        "".join(parts),
        loss_spans,
        len(turns),
        n_repeated,
        n_tokens,
        n_tokens > limits.tokens,
    )


def _summarise_windows(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_size: int = 512
) -> Batches:
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
