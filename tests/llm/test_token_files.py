import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from fare_ledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, stored_tokens
from fare_ledger.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    reference_token_ids,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_tuples

ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}


def reference_corpus(rows, tokenizer_name):
    sequences = [[*reference_token_ids(tokenizer_name, text), 2] for _, text in rows]
    starts = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, sequences)
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_round_trip_and_partial_reads(
    spark, encoder, tmp_path, as_if_large, configure, encoding
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    rng = random.Random(0)
    output_dir = f"{tmp_path}/a [1]"
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(" ".join(random_text(rng, 60)) for _ in range(900))],
            -3,
        )
    )
    rows += [rows[-1], (None, "no id")]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rng.sample(rows, len(rows))), "part", "start"
    )
    layout = TokenFileLayout(encoding, row_group_bytes=8000, page_bytes=1000)
    write_token_files(docs_df, output_dir, encoder, 2, layout)

    stored_df = read_token_files(spark, output_dir)
    expected = reference_corpus(rows, BYTE_TOKENIZER)
    assert collect_tuples(stored_df.orderBy("start")) == expected
    stream = [token for *_, ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (50_001, 120_007),
        (len(stream) - 3, 10**12),
        (9000, 9000),
    ]:
        chunks = collect_tuples(
            read_token_range(spark, output_dir, start, stop).orderBy("start"),
            "token_ids",
        )
        assert [token for (ids,) in chunks for token in ids] == stream[start:stop]

    plan = get_final_plan(stored_df.filter("doc_id = 7").drop("token_ids"))
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan
    metadata = pq.read_metadata(max((tmp_path / "a [1]" / "tokens").glob("*.parquet")))
    ids, tokens = (metadata.row_group(0).column(index) for index in (0, 3))
    assert metadata.num_row_groups > 1 and ENCODINGS[encoding] in tokens.encodings
    assert ids.has_column_index and tokens.has_offset_index


def test_duplicate_ids_are_ordered_deterministically(spark, encoder, tmp_path):
    rows = [(doc_id, f"text {n}") for doc_id in (7, None) for n in range(20)]

    def write_and_read(name, input_rows):
        write_token_files(
            make_docs_df(spark, input_rows), f"{tmp_path}/{name}", encoder, 2
        )
        return collect_tuples(
            read_token_files(spark, f"{tmp_path}/{name}").orderBy("start")
        )

    forward_result = write_and_read("forwards", rows)
    assert forward_result == write_and_read("backwards", rows[::-1])
    assert [row[0] for row in forward_result] == [doc_id for doc_id, _ in rows]


def test_empty_input_writes_empty_corpus(spark, encoder, tmp_path):
    write_token_files(make_docs_df(spark, []), str(tmp_path), encoder, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert read_token_range(spark, str(tmp_path), 0, 9).count() == 0


def test_stored_tokens_on_sample_data(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert sorted(collect_tuples(stored_tokens(spark, sample_dir))) == [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in reference_corpus(rows, WORD_TOKENIZER)
    ]
