"""Build chat training examples from multi-party dialogues, one per participant perspective.

Each participant in turn is rendered as the assistant and everyone else as a named user, in ChatML
format. The loss mask covers only the assistant's content and end markers, so each turn contributes
to the loss exactly once across all perspectives.

A long dialogue is never loaded into a single task. Its turns are ordered by a distributed sort and
split into chunks by cumulative size, and each chunk is rendered independently for each participant.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    when,
)

from fare_ledger.llm.batches import sizes_to_bounds, enumerate_parts
from fare_ledger.llm.tokens import TEXT_BYTES_PER_CALL, Encoder
from fare_ledger.operators.joins import lookup_join
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import materialize, materialize_with_count

register_pickle_by_value(__name__)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM_ROLE = "system"

_EXAMPLES_SCHEMA = (
    "conv_id long, segment long, chunk long, participant string, text string, "
    "mask_spans array<struct<start: int, stop: int>>, "
    "token_ids array<int>, loss_mask array<boolean>"
)
_TURNS_PER_BUCKET = 1024
_MARKUP_BYTES = 40


def rotate_perspectives(
    turns: DataFrame,
    encoder: Encoder,
    max_turns: int | None = None,
    context_turns: int = 8,
    chunk_bytes: int = 2**20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` (the speaker) and ``text`` for each speaker.

    Returns ``conv_id``, ``segment``, ``chunk``, ``participant``, ``text``, the ``mask_spans`` to
    train on (zero-based code point offsets, ``stop`` exclusive), and their tokenized equivalents,
    ``token_ids`` and ``loss_mask``. No token crosses a span boundary.

    By default, a dialogue of any length is rendered in full as segment 0. One larger than about
    ``chunk_bytes`` yields several rows per participant, to be concatenated in ``chunk`` order.
    Chunks end on turn boundaries, so a single turn must fit in one task.

    If ``max_turns`` is set, longer dialogues are split into consecutive segments, each rendered for
    its own speakers. A segment then starts with all earlier system turns and the preceding
    ``context_turns`` turns, all excluded from the loss.

    ``system`` and null-role turns appear in every perspective but have none of their own, so a
    segment with only such turns yields no example. Null text is treated as empty, and ``<|`` in a
    text or name is escaped as ``< |`` to prevent special token injection. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept as separate turns. Null ids
    form one dialogue. Other columns are ignored, and empty input yields empty output.
    """
    turns = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id, 0L AS segment) AS dialogue",
        "struct(true AS is_own, turn IS NULL AS last, turn, role, nvl(text, '') AS text) AS turn",
    )
    if max_turns is not None:
        turns = _split_into_segments(turns, max_turns, context_turns)

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for example in _render_perspectives(batches):
            buffer.append(example)
            buffer_size += sum(map(len, example["parts"]))
            if buffer_size >= TEXT_BYTES_PER_CALL:
                yield _build_masked_batch(buffer, encoder)
                buffer, buffer_size = [], 0
        if buffer:
            yield _build_masked_batch(buffer, encoder)

    chunks = _group_into_chunks(turns, chunk_bytes).select(
        "dialogue.*", "chunk", "participants", "turns"
    )
    return chunks.mapInArrow(render, _EXAMPLES_SCHEMA)


def _split_into_segments(
    turns: DataFrame, max_turns: int, context_turns: int
) -> DataFrame:
    """Emit each turn once per segment it appears in, with ``is_own`` false for context copies."""
    short_df, long_df = _split_by_dialogue_size(turns, lit(1), max_turns)
    if long_df is None:
        return short_df
    index = col("before")
    max_index = col("total") - 1
    visible_until = when(col("turn.role") == SYSTEM_ROLE, max_index).otherwise(
        least(index + context_turns, max_index)
    )
    own_segment = floor(index / max_turns)
    last_segment = floor(visible_until / max_turns)
    segmented_df = long_df.withColumn(
        "segment", explode(sequence(own_segment, last_segment, lit(1)))
    ).select(
        col("dialogue").withField("segment", col("segment")),
        col("turn").withField("is_own", col("segment") == own_segment),
    )
    return short_df.union(segmented_df)


def _group_into_chunks(turns: DataFrame, chunk_bytes: int) -> DataFrame:
    """Collect the sorted ``turns`` of each ``chunk`` and the ``participants`` to render them for."""
    turn_bytes = octet_length(concat_ws("", "turn.role", "turn.text")) + _MARKUP_BYTES
    speaker = when(
        col("turn.is_own") & (col("turn.role") != SYSTEM_ROLE), col("turn.role")
    )
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    short_df, long_df = _split_by_dialogue_size(turns, turn_bytes, chunk_bytes)
    single_chunks = short_df.groupBy(
        "dialogue", lit(0).cast("long").alias("chunk")
    ).agg(sorted_turns, sort_array(collect_set(speaker)).alias("participants"))
    if long_df is None:
        return single_chunks
    chunk = floor(col("before") / chunk_bytes).alias("chunk")
    chunks = materialize(long_df.groupBy("dialogue", chunk).agg(sorted_turns))
    speakers = (
        long_df.filter(isnotnull(speaker)).select("dialogue", array(speaker)).distinct()
    )
    join_keys = ["dialogue", "chunk"]
    perspectives = chunks.select(*join_keys).join(
        speakers.toDF("dialogue", "participants"), "dialogue"
    )
    # Rendering is expensive relative to its input, so partitions must not be coalesced by size.
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return single_chunks.unionByName(
        lookup_join(perspectives, chunks, join_keys).repartition(
            num_partitions, *perspectives.columns
        )
    )


def _split_by_dialogue_size(
    turns: DataFrame, size: Column, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns by whether their dialogue's total size is at most ``limit`` or exceeds it.

    The second DataFrame adds the dialogue's ``total`` size and the cumulative size ``before`` each
    turn. It is None if no dialogue exceeds the limit.
    """
    totals = turns.groupBy("dialogue").agg(F.sum(size).alias("total"))
    totals, num_oversized = materialize_with_count(
        totals.filter(col("total") > limit), count("*")
    )
    if not num_oversized:
        return turns, None
    long_df = _with_running_sum(lookup_join(turns, totals, ["dialogue"], "inner"), size)
    return lookup_join(turns, totals, ["dialogue"], "left_anti"), materialize(long_df)


def _with_running_sum(turns: DataFrame, size: Column) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` within each dialogue.

    Sums are computed within small buckets of sorted turns, then offset by the preceding buckets.
    A unique id is added first so that the sort does not send all identical turns to one partition.
    """
    row_id = monotonically_increasing_id()
    with_ids = materialize(turns.withColumn("serial", row_id))
    ordered = with_ids.orderBy("dialogue", "turn", "serial").withColumn(
        "serial", row_id
    )
    bucketed = materialize(ordered).withColumn(
        "stretch", expr(f"serial DIV {_TURNS_PER_BUCKET}")
    )
    bucket_keys = ["dialogue", "stretch"]
    bucket_offset = F.sum("size").over(
        Window.partitionBy("dialogue").orderBy("stretch")
    ) - col("size")
    local_sum = (
        F.sum(size).over(Window.partitionBy(*bucket_keys).orderBy("serial")) - size
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(size).alias("size"))
        .select(*bucket_keys, bucket_offset.alias("shift"))
    )
    return bucketed.join(offsets, bucket_keys).withColumn(
        "before", col("shift") + local_sum
    )


def _render_perspectives(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_struct_array():
            chunk = row.as_py()
            turns = chunk.pop("turns")
            participants = chunk.pop("participants")
            for participant in participants:
                yield chunk | {
                    "participant": participant,
                    "parts": _render_dialogue(turns, participant),
                }


def _render_dialogue(turns: list[dict], participant: str) -> list[str]:
    """Render turns as alternating context and target parts, starting and ending with context."""
    parts, context = [], []
    for turn in turns:
        speaker = turn["role"]
        content = _escape_special_tokens(turn["text"]) + TURN_END
        if speaker == participant and turn["is_own"]:
            parts += ["".join([*context, f"{TURN_START}assistant\n"]), content]
            context = ["\n"]
        else:
            header = (
                "assistant"
                if speaker == participant
                else _format_speaker_header(speaker)
            )
            context.append(f"{TURN_START}{header}\n{content}\n")
    return [*parts, "".join(context)]


def _format_speaker_header(speaker: str | None) -> str:
    if speaker is None:
        return "user"
    if speaker == SYSTEM_ROLE:
        return SYSTEM_ROLE
    return (
        f"user name={_escape_special_tokens(json.dumps(speaker, ensure_ascii=False))}"
    )


def _escape_special_tokens(text: str) -> str:
    return text.replace("<|", "< |")


def _build_masked_batch(examples: list[dict], encoder: Encoder) -> pa.RecordBatch:
    dialogues = [example["parts"] for example in examples]
    token_ids, part_bounds = encoder.encode(
        pa.array([part for parts in dialogues for part in parts])
    )
    part_counts = [len(parts) for parts in dialogues]
    is_target = enumerate_parts(part_counts)[1] % 2 == 1
    bounds = part_bounds[sizes_to_bounds(part_counts)]
    spans = [
        list(pairwise(sizes_to_bounds([*map(len, parts)]).tolist()))[1::2]
        for parts in dialogues
    ]
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    return pa.record_batch(
        {
            "conv_id": pa.array(
                [example["conv_id"] for example in examples], pa.int64()
            ),
            "segment": [example["segment"] for example in examples],
            "chunk": [example["chunk"] for example in examples],
            "participant": [example["participant"] for example in examples],
            "text": ["".join(parts) for parts in dialogues],
            "mask_spans": pa.array(spans, pa.list_(span_type)),
            "token_ids": pa.ListArray.from_arrays(bounds, token_ids.astype(np.int32)),
            "loss_mask": pa.ListArray.from_arrays(
                bounds, is_target.repeat(np.diff(part_bounds))
            ),
        }
    )
