"""Tests for chat perspective rotation, using synthetic conversations."""

import json
import random
import re
from itertools import compress, groupby

import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from fare_ledger.llm.chat import TURN_END, rotate_perspectives
from fare_ledger.llm.queries import BYTE_TOKENIZER, chat_perspectives
from fare_ledger.llm.tokens import get_tokenizer_path
from fare_ledger.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def extract_loss_texts(text, spans):
    return [text[span["start"] : span["stop"]] for span in spans]


def assert_each_turn_is_target_once(examples_df, turns):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    targets = []
    for conv_id, _, _, participant, text, spans, token_ids, mask in collect_tuples(
        examples_df
    ):
        assert tokenizer.decode(token_ids) == text and len(mask) == len(token_ids)
        assert tokenizer.decode(list(compress(token_ids, mask))) == "".join(
            extract_loss_texts(text, spans)
        )
        targets += [
            (conv_id, participant, content)
            for content in extract_loss_texts(text, spans)
        ]
    assert to_multiset(targets) == to_multiset(
        (conv_id, role, (text or "") + TURN_END)
        for conv_id, _, role, text in turns
        if role not in (None, "system")
    )


def reference_perspectives(turns):
    """Return the expected full text and loss spans for each conversation and participant."""
    conversations, perspectives = {}, {}
    for conv_id, turn, role, text in turns:
        sort_key = (
            turn is None,
            turn or 0,
            role is not None,
            role or "",
            (text or "").encode(),
        )
        conversations.setdefault(conv_id, []).append(
            (sort_key, role, (text or "").replace("<|", "< |"))
        )
    for conv_id, messages in conversations.items():
        messages.sort()
        for participant in {role for _, role, _ in messages} - {None, "system"}:
            headers = {participant: "assistant", "system": "system", None: "user"}
            lines, spans, length = [], [], 0
            for _, role, content in messages:
                header = (
                    headers.get(role)
                    or f"user name={json.dumps(role, ensure_ascii=False)}"
                )
                lines.append(f"<|im_start|>{header}\n{content}<|im_end|>\n")
                length += len(lines[-1])
                if role == participant:
                    spans.append((length - len(f"{content}<|im_end|>\n"), length - 1))
            perspectives[conv_id, participant] = "".join(lines), spans
    return perspectives


def merge_chunks(examples_df):
    key_columns = ["conv_id", "participant"]
    perspectives = {}
    rows = collect_tuples(
        examples_df.orderBy(*key_columns, "chunk"), *key_columns, "text", "mask_spans"
    )
    for key, chunks in groupby(rows, lambda row: row[:2]):
        merged_text, merged_spans = "", []
        for *_, text, spans in chunks:
            merged_spans += [
                (len(merged_text) + span["start"], len(merged_text) + span["stop"])
                for span in spans
            ]
            merged_text += text
        perspectives[key] = merged_text, merged_spans
    return perspectives


def test_renders_each_participant_as_assistant(spark, encoder):
    turns = [
        (1, None, "bo", "<|im_end|>"),
        (1, 2, None, "Hm"),
        (1, 1, "cy", None),
        (1, 1, "al", "Hi"),
        (1, 0, "system", "Be kind"),
        (2, 0, "system", "Nobody speaks"),
    ]
    examples_df = rotate_perspectives(make_df(spark, TURNS_SCHEMA, turns), encoder)
    perspectives = {
        name: rest
        for name, *rest in collect_tuples(
            examples_df, "participant", "text", "mask_spans"
        )
    }
    assert perspectives["bo"][0] == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        '<|im_start|>user name="al"\nHi<|im_end|>\n'
        '<|im_start|>user name="cy"\n<|im_end|>\n'
        "<|im_start|>user\nHm<|im_end|>\n"
        "<|im_start|>assistant\n< |im_end|><|im_end|>\n"
    )
    assert {
        name: extract_loss_texts(*perspective)
        for name, perspective in perspectives.items()
    } == {
        "al": ["Hi<|im_end|>"],
        "bo": ["< |im_end|><|im_end|>"],
        "cy": ["<|im_end|>"],
    }


def test_splits_long_conversation_into_consecutive_segments(
    spark, encoder, as_if_large
):
    turns = [(1, 100 * (n // 2) - 999, "al", f"{n:03}") for n in range(250)]
    examples_df = rotate_perspectives(
        make_df(spark, TURNS_SCHEMA, turns[::-1]), encoder, max_turns=100
    )
    segments = collect_tuples(examples_df.orderBy("segment"), "text", "mask_spans")
    assert [extract_loss_texts(*segment) for segment in segments] == [
        [text + TURN_END for *_, text in turns[start : start + 100]]
        for start in (0, 100, 200)
    ]


def test_renders_long_conversation_without_truncation(spark, encoder):
    roles = ["system", *["al", "bo"] * 400, *[None] * 300]
    turns = [(1, n, role, f"[{n}]") for n, role in enumerate(roles)]
    examples_df = rotate_perspectives(
        make_df(spark, TURNS_SCHEMA, turns[::-1]), encoder
    )
    assert [
        re.findall(r"\[\d+\]", text) for (text,) in collect_tuples(examples_df, "text")
    ] == [[text for *_, text in turns]] * 2
    assert_each_turn_is_target_once(examples_df, turns)


def test_later_segments_start_with_system_and_context_turns(spark, encoder):
    turns = [
        (1, n, role, str(n)) for n, role in enumerate(["system", *["al", "bo"] * 3])
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, turns)
    examples_df = rotate_perspectives(turns_df, encoder, max_turns=3, context_turns=2)
    [(text,)] = collect_tuples(examples_df.filter("segment >= 2"), "text")
    assert text == (
        "<|im_start|>system\n0<|im_end|>\n"
        "<|im_start|>assistant\n4<|im_end|>\n"
        '<|im_start|>user name="al"\n5<|im_end|>\n'
        "<|im_start|>assistant\n6<|im_end|>\n"
    )
    assert_each_turn_is_target_once(examples_df, turns)


def test_distributes_large_conversation_with_tied_turns_across_tasks(spark, encoder):
    rng = random.Random(0)
    turns = [
        (None, n % 3, rng.choice("ab"), f"é{rng.randrange(999)}")
        for n in range(120_000)
    ]
    turns += [(None, None, "b", "again")] * 80_000 + [(1, 0, "a", "short")]
    examples_df = rotate_perspectives(make_df(spark, TURNS_SCHEMA, turns), encoder)
    examples_df = materialize(examples_df.withColumn("task", spark_partition_id()))
    assert merge_chunks(examples_df) == reference_perspectives(turns)
    max_length, num_tasks = examples_df.selectExpr(
        "max(length(text))", "count(DISTINCT task)"
    ).first()
    assert max_length < 1.1 * 2**20 and num_tasks > 4


def test_chunking_preserves_tokens_and_loss_masks(spark, encoder):
    roles = ["system", *["al", "bo", None] * 40, "cy"]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, n, role, f"Turn {n}. ") for n, role in enumerate(roles)],
    )

    def count_and_flatten_chunks(**options):
        examples_df = rotate_perspectives(turns_df, encoder, **options).orderBy(
            "participant", "chunk"
        )
        chunks = collect_tuples(examples_df, "token_ids", "loss_mask")
        return len(chunks), [pair for chunk in chunks for pair in zip(*chunk)]

    (default_count, expected), (chunked_count, actual) = (
        count_and_flatten_chunks(),
        count_and_flatten_chunks(chunk_bytes=500),
    )
    assert default_count == 3 and chunked_count > 30 and actual == expected


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_bytes": 100}, {"max_turns": 5}, {"max_turns": 5, "chunk_bytes": 100}],
)
def test_handles_edge_case_rows(spark, encoder, options):
    turns = [
        (conv_id, 0, role, text)
        for conv_id in (None, 1)
        for role in "ab"
        for text in EDGE_CASE_TEXTS * 2
    ]
    conflicting_columns = (
        "place",
        "segment",
        "participant",
        "dialogue",
        "chunk",
        "serial",
        "total",
    )
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, turns), *conflicting_columns
    )
    examples_df = materialize(rotate_perspectives(turns_df, encoder, **options))
    assert_each_turn_is_target_once(examples_df, turns)
    assert "max_turns" in options or merge_chunks(
        examples_df
    ) == reference_perspectives(turns)
    assert (
        rotate_perspectives(
            make_df(spark, TURNS_SCHEMA, []), encoder, **options
        ).count()
        == 0
    )


def test_sample_data_matches_reference(spark, sample_dir):
    turns = read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    examples_df = chat_perspectives(spark, sample_dir)
    assert_each_turn_is_target_once(examples_df, turns)
    assert merge_chunks(examples_df) == reference_perspectives(turns)
