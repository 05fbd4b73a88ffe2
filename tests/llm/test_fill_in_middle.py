"""Tests for fill-in-the-middle examples and their boundary sets, using synthetic texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from fare_ledger.llm.boundary_sets import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from fare_ledger.llm.fill_in_middle import FimConfig, fill_in_middle, restore_text
from fare_ledger.llm.queries import infilling_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, collect_tuples


def reference_example(doc_id, text, config):
    text, hash_key = text or "", f"{config.seed}:{'' if doc_id is None else doc_id}"
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(hash_key.encode()).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    has_marker = any(marker in text for marker in config.markers)
    if not text or has_marker or hash_values[2] % 100 >= config.rate_percent:
        return doc_id, len(units), "plain", None, None, text
    start, stop = sorted(value % (len(units) + 1) for value in hash_values[:2])
    parts = dict(
        zip("pms", map("".join, (units[:start], units[start:stop], units[stop:])))
    )
    form = "spm" if hash_values[3] % 100 < config.spm_percent else "psm"
    markers = dict(zip("psm", config.markers))
    output = "".join(markers[part] + parts[part] for part in form)
    return doc_id, len(units), form, len(parts["p"]), len(parts["m"]), output


def test_select_returns_position_of_every_rank_for_all_container_types():
    rng = np.random.default_rng(0)
    chunks = [
        rng.random(CHUNK_SIZE) < 0.01,
        rng.random(CHUNK_SIZE) < 0.2,
        np.zeros(CHUNK_SIZE, bool),
        np.repeat(rng.random(CHUNK_SIZE // 64) < 0.1, 64),
        np.ones(CHUNK_SIZE, bool),
        rng.random(CHUNK_SIZE // 3) < 0.5,
    ]
    is_member = np.concatenate(chunks)
    boundaries = BoundarySet(is_member)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types
    assert [*map(boundaries.select, range(len(boundaries)))] == np.flatnonzero(
        is_member
    ).tolist()
    for rank in (-1, len(boundaries)):
        with pytest.raises(IndexError):
            boundaries.select(rank)


@pytest.mark.parametrize(
    "infilling", [FimConfig(), FimConfig(7, 100, 50, "⟦", "<|s|>", "[mid]")]
)
def test_examples_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(0)
    fragments = [
        "<",
        "P",
        "S",
        "M",
        ">",
        "<S",
        "ab",
        "Z",
        "é",
        "😀",
        " ",
        "\n",
        "@[`{",
        "Á",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(900)),
    ]
    mixed_text = "語" * 70_000 + "x" * 140_000 + " ".join(random_text(rng, 30_000))
    rows = [
        *enumerate([*texts, *[mixed_text] * 12]),
        (None, "a b c"),
        (-3, "a b"),
        *[(5, "a b")] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "form", "cuts", "digest", "output"
    )
    examples_df = fill_in_middle(docs_df, infilling)
    assert to_multiset(collect_tuples(examples_df)) == to_multiset(
        reference_example(*row, infilling) for row in rows
    )
    restored_col = restore_text(col("output"), col("form"), infilling)
    assert to_multiset(
        collect_tuples(examples_df, "doc_id", restored_col)
    ) == to_multiset((doc_id, text or "") for doc_id, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(fill_in_middle(make_docs_df(spark, []))) == []


@pytest.mark.parametrize("marker", ["", "<S>", "S", "@@", ">x"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="can be confused"):
        FimConfig(prefix_marker=marker)


def test_plan_selects_split_points_once_without_shuffle(spark, sample_dir):
    plan = get_final_plan(infilling_examples(spark, sample_dir))
    assert plan.count("_select_cuts(") == 1 and "Exchange" not in plan
