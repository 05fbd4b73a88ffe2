import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fare_ledger.llm.queries import BYTE_TOKENIZER
from fare_ledger.llm.tokens import get_tokenizer_path
from fare_ledger.workspace import materialize, get_shared_folder
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_text,
    make_df,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
RNG = random.Random(0)
ITEM, PASSAGE, ORIGINAL, OWN, LONG = (
    " ".join(random_text(RNG, n)) for n in (20, 60, 200, 90, 20_000)
)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, ITEM)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    texts = {
        1: f"{ORIGINAL}\n{PASSAGE}",
        2: f"{ORIGINAL} changed {PASSAGE}",
        3: f"{PASSAGE} {OWN}",
        4: PASSAGE,
        5: f"As they say: {ITEM}.",
        None: LONG,
    } | dict(enumerate(EDGE_CASE_TEXTS, start=10))
    rows = [
        (doc_id, text, None, "s", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [*rows, rows[0]]),
        "n_removed_words",
        "kept",
        "length",
    )
    expected_dtypes = docs_df.dtypes
    for (_, stage), ids_pending_removal in zip(
        corpus_pipeline.STAGES, [[2, 4, 5], [4, 5], [5], []]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        assert to_multiset(collect_tuples(docs_df, "doc_id")) == to_multiset(
            zip([1, 1, 3, None, *ids_pending_removal])
        )

    expected_rows = [(1, texts[1]), (1, texts[1]), (3, OWN), (None, LONG)]
    assert to_multiset(
        collect_tuples(docs_df, "doc_id", "text", "n_chars", "n_removed_words")
    ) == to_multiset(
        (doc_id, text, len(text), "mine") for doc_id, text in expected_rows
    )
    piece_lengths = collect_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), "length"
    )
    expected_token_count = sum(
        len(reference_token_ids(BYTE_TOKENIZER, text)) + 1 for _, text in expected_rows
    )
    assert sum(length for (length,) in piece_lengths) == expected_token_count


def test_empty_input_returns_no_sequences(spark, data_dir):
    make_df(spark, DOCS_SCHEMA, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def reference_retained_words(data_dir):
    """Return the words expected to remain in each document after the first four stages."""
    rows = read_rows(data_dir, "documents", "doc_id", "text", "lang", "source")
    reasons = brute_force.quality_reasons([row[1:] for row in rows])
    rows = [row[:2] for row, reason in zip(rows, reasons) if not reason]
    rows = [
        row
        for row, result in zip(rows, brute_force.near_duplicates(rows))
        if result[-1]
    ]
    rows = [
        (
            doc_id,
            " ".join(
                word
                for position, word in enumerate(split_words(text))
                if position not in repeated_positions
            ),
        )
        for (doc_id, text), repeated_positions in zip(
            rows, brute_force.find_repeated_word_positions(rows, 50)
        )
    ]
    contamination = brute_force.compute_contamination(
        rows, read_rows(data_dir, "benchmark", "item_id", "text")
    )
    return {
        doc_id: split_words(text)
        for (doc_id, text), (*_, is_contaminated) in zip(rows, contamination)
        if text and not is_contaminated
    }


def test_sample_run_matches_reference_and_cleans_up_intermediate_files(
    spark, sample_dir
):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    output_dirs = {Path(urlparse(path).path).parent for path in pieces_df.inputFiles()}
    assert set(shared_dir.iterdir()) - existing_paths == output_dirs

    tokens_by_doc = {}
    sequence_lengths = Counter()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    rows = collect_tuples(
        pieces_df.orderBy("piece"), "doc_id", "sequence_id", "length", "token_bytes"
    )
    for doc_id, sequence_id, length, token_bytes in rows:
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
        sequence_lengths[sequence_id] += length
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1], False)
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert {
        doc_id: split_words(text) for doc_id, text in texts.items()
    } == reference_retained_words(sample_dir)
    expected_bins = brute_force.pack_best_fit([row[2] for row in rows], 1024)
    assert sorted(sequence_lengths.values()) == sorted(map(sum, expected_bins))
