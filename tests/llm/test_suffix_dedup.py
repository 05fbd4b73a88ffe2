import random

import pytest

from fare_ledger.llm.queries import repeated_passages
from fare_ledger.llm.suffix_dedup import remove_repeated_passages
from tests.llm.brute_force import spans_to_positions, find_repeated_word_positions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_tuples


def assert_matches_brute_force(deduped_df, rows, width):
    assert to_multiset(
        (
            doc_id,
            " ".join(split_words(text)) if count else text,
            count,
            spans_to_positions(spans),
        )
        for doc_id, text, count, spans in collect_tuples(
            deduped_df, "doc_id", "text", "n_removed_words", "removed_spans"
        )
    ) == to_multiset(
        (
            doc_id,
            remove_words(text, positions) if positions else text,
            len(positions),
            frozenset(positions),
        )
        for (doc_id, text), positions in zip(
            rows, find_repeated_word_positions(rows, width)
        )
    )


def remove_words(text, positions):
    return " ".join(
        word for index, word in enumerate(split_words(text)) if index not in positions
    )


@pytest.mark.parametrize(("width", "block"), [(50, 512), (50, 3), (11, 4), (2, 512)])
def test_removed_spans_match_brute_force(spark, as_if_large, width, block):
    rng = random.Random(width)
    source = random_text(rng, 3 * width)

    def random_excerpt():
        start = rng.randrange(2 * width)
        return source[start : start + width + rng.choice([-1, 0, 0, 1, width])]

    texts = [
        random_text(rng, rng.randrange(40)) + random_excerpt() + random_excerpt()
        for _ in range(80)
    ]
    texts += [rng.choices("ab", k=rng.randrange(3 * width)) for _ in range(80)]
    texts += [["a"] * count for count in (width - 1, width, 900)] + [
        random_text(rng, 20_000)
    ] * 2
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    rows += [rows[0], (0, " ".join(source)), (None, " ".join(source)), (None, None)]
    assert_matches_brute_force(
        remove_repeated_passages(make_docs_df(spark, rows), width, block), rows, width
    )


@pytest.mark.parametrize("block", [512, 1])
def test_keeps_only_first_occurrence_within_document(spark, block):
    rng = random.Random(0)
    passage, middle, end = (
        " ".join(random_text(rng, count)) for count in (60, 900, 30)
    )
    row_with_repeats = (1, f"{passage} {middle} {passage} {end} {passage}")
    docs_df = make_docs_df(
        spark, [row_with_repeats, row_with_repeats, (2, " ".join(["a"] * 200))]
    )
    deduped_df = remove_repeated_passages(docs_df, suffixes_per_block=block)
    expected = (1, f"{passage} {middle} {end}")
    assert sorted(collect_tuples(deduped_df, "doc_id", "text")) == [
        expected,
        expected,
        (2, " ".join(["a"] * 50)),
    ]


def test_preserves_remaining_text_and_other_columns(spark):
    expected_by_text = {
        "a b c a b c": "a b c",
        " É\ta b c\n\nx  y ": " É\tx  y ",
        "z\n a b c ": "z",
        "a  b\nc": "",
        "A b c": "A b c",
    }
    docs_df = with_conflicting_columns(
        make_docs_df(spark, enumerate(expected_by_text)),
        "repeats",
        "doc",
        "n_removed_words",
    )
    deduped_df = remove_repeated_passages(docs_df, min_words=3)
    assert deduped_df.columns == [*docs_df.columns, "removed_spans"]
    assert sorted(collect_tuples(deduped_df, "doc_id", "text", "repeats")) == [
        (doc_id, text, "mine") for doc_id, text in enumerate(expected_by_text.values())
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_is_unchanged(spark, rows):
    assert (
        collect_tuples(
            remove_repeated_passages(make_docs_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_repeated_passages_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert_matches_brute_force(repeated_passages(spark, sample_dir), rows, 50)
