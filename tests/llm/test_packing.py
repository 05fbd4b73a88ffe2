import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fare_ledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from fare_ledger.llm.queries import BYTE_TOKENIZER, packed_pieces
from tests.llm.brute_force import pack_best_fit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    reference_token_ids,
    random_text,
    make_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(BYTE_TOKENIZER, text), 2], "<u4")
        for piece_index, stop in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, token_ids[
                start:stop
            ].tobytes()


def assert_best_fit(placements, capacity):
    """Assert that (sequence_id, offset, length) placements are contiguous and match best-fit sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    expected_bins = pack_best_fit([length for *_, length in placements], capacity)
    assert sorted(sequence_lengths.values()) == sorted(map(sum, expected_bins))
    assert sorted(sequence_lengths) == list(range(len(expected_bins)))


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_plan_matches_sequential_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(50):
        max_length = rng.randint(1, capacity)
        histogram = Counter(
            rng.randint(1, max_length) for _ in range(rng.randrange(200))
        )
        placements = [
            (
                step.first_bin + i // step.per_bin,
                step.offset + i % step.per_bin * step.length,
                step.length,
            )
            for step in plan_best_fit(histogram, capacity)
            for i in range(step.pieces)
        ]
        assert Counter(length for *_, length in placements) == histogram
        assert_best_fit(placements, capacity)


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12) for length in range(1, 1025)}
    steps = plan_best_fit(histogram, 1024)
    assert len(steps) <= 3 * 1024**1.5
    assert sum(step.pieces for step in steps) == sum(histogram.values())


def test_sequences_contain_every_token_exactly_once(spark, encoder, as_if_large):
    rng = random.Random(1)
    texts = [" ".join(random_text(rng, rng.randrange(40))) for _ in range(200)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127]))
    rows += [rows[0], (0, "the same id"), (None, "no id")]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_docs_df(spark, rows), "length"),
        encoder,
        64,
        end_id=2,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "rank", "step", "cell", "offset"), 64
    )
    assert to_multiset(collect_tuples(packed_df, *pieces_df.columns)) == to_multiset(
        reference_pieces(rows, 64)
    )
    assert set(collect_tuples(packed_df, "rank", "step", "cell")) == {("mine",) * 3}
    assert_best_fit(collect_tuples(packed_df, "sequence_id", "offset", "length"), 64)

    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "token_bytes")
    )
    for sequence_id, offset, token_bytes in collect_tuples(
        packed_df, "sequence_id", "offset", "token_bytes"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, encoder):
    assert (
        pack_pieces(
            tokenize_and_split(make_docs_df(spark, []), encoder, 8, 2), 8
        ).count()
        == 0
    )
    pieces_df = make_df(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, 9), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)


def test_sample_data_matches_reference(spark, sample_dir):
    packed_df = packed_pieces(spark, sample_dir)
    expected = reference_pieces(
        read_rows(sample_dir, "documents", "doc_id", "text"), 1024
    )
    assert to_multiset(
        collect_tuples(packed_df.drop("sequence_id", "offset"))
    ) == to_multiset(
        (*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in expected
    )
    assert_best_fit(collect_tuples(packed_df, "sequence_id", "offset", "length"), 1024)
