import hashlib
import random

import pytest

from fare_ledger.llm import decontamination
from fare_ledger.llm.decontamination import (
    ContaminationConfig,
    find_contamination,
    remove_contaminated,
)
from fare_ledger.llm.queries import benchmark_contamination
from tests.llm.brute_force import compute_contamination, spans_to_positions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    make_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    long_item = random_text(rng, 30)
    vocabulary = ["a", "B", "b,", "é", "É"]
    items = [(n, " ".join(rng.choices(vocabulary, k=n))) for n in range(3, 16)]
    items += [
        (20, " ".join(long_item)),
        (100, " ".join(long_item[5:])),
        (20, "Lone"),
        (21, None),
    ]
    items += [(22, "?!"), (None, "no id"), (23, "a " * 20), items[0]]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(200))) for _ in range(60)]
    texts += [
        " ".join(long_item[start : start + n]).upper()
        for start in (0, 9)
        for n in (12, 13)
    ]
    texts += [
        "_".join(random_text(rng, count) + long_item[:13])
        for count in (247, 248, 30_000)
    ]
    texts += [*EDGE_CASE_TEXTS, "LONE", "no-id", "a " * 500, " ".join(long_item[::-1])]
    rows = list(enumerate(texts))
    return [*rows, rows[0], (0, "lone"), (None, "lone"), (None, "clean")], items


@pytest.mark.parametrize(
    "criteria",
    [ContaminationConfig(), ContaminationConfig(shingle_words=2, shingles_per_pass=30)],
)
def test_contamination_matches_brute_force_sliding_window(spark, corpus, criteria):
    rows, items = corpus
    result_df = find_contamination(
        make_docs_df(spark, rows), make_df(spark, ITEMS_SCHEMA, items), criteria
    )
    assert to_multiset(
        (
            doc_id,
            n_words,
            spans_to_positions(spans),
            tuple(item_ids),
            is_contaminated,
            n_hit,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated, spans in collect_tuples(
            result_df
        )
    ) == to_multiset((*row, len(row[2])) for row in compute_contamination(rows, items))


def test_removal_filters_per_row_and_preserves_columns(spark, corpus):
    rows, items = corpus
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "words", "item_id", "contaminated"
    )
    clean_df = remove_contaminated(
        docs_df, with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items), "window")
    )
    expected = [
        row
        for row, result in zip(rows, compute_contamination(rows, items))
        if not result[-1]
    ]
    assert clean_df.columns == docs_df.columns and to_multiset(
        collect_tuples(clean_df, "doc_id", "text")
    ) == to_multiset(expected)


def test_shared_preamble_is_verified_once_regardless_of_item_count(spark, monkeypatch):
    rng = random.Random(1)
    hit_counts = []
    original_verified_hits = decontamination._verified_hits

    def spy_verified_hits(*args):
        hit_counts.append(original_verified_hits(*args).count())
        return original_verified_hits(*args)

    monkeypatch.setattr(decontamination, "_verified_hits", spy_verified_hits)
    preamble = " ".join(random_text(rng, 20))
    docs_df = make_docs_df(spark, [(n, f"{preamble} text{n}") for n in range(100)])
    for num_items in (2, 400):
        items_df = make_df(
            spark,
            ITEMS_SCHEMA,
            [(n, f"{preamble} question{n}") for n in range(num_items)],
        )
        result_df = find_contamination(docs_df, items_df).selectExpr(
            "n_hit", "size(item_ids)"
        )
        assert collect_tuples(result_df) == [(20, num_items)] * 100
    assert hit_counts == [800, 800]


def test_handles_empty_documents_or_benchmark(spark):
    no_items_result_df = find_contamination(
        make_docs_df(spark, [(1, "a b")]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_tuples(no_items_result_df) == [(1, 2, 0, [], False, [])]
    assert (
        find_contamination(
            make_docs_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


def test_sample_data_matches_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    assert to_multiset(
        collect_tuples(benchmark_contamination(spark, sample_dir))
    ) == to_multiset(
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, hit_positions, item_ids, is_contaminated in compute_contamination(
            rows, items
        )
    )
