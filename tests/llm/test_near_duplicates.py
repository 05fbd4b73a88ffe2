import random
from dataclasses import replace
from itertools import combinations

import pytest

from fare_ledger.llm.linking import LinkLimits, Linker
from fare_ledger.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from fare_ledger.llm.queries import near_duplicate_groups
from tests.llm.brute_force import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)

    def replace_random_words(words, num_edits):
        replacements = dict(
            zip(rng.sample(range(len(words)), num_edits), random_text(rng, num_edits))
        )
        return [replacements.get(position, word) for position, word in enumerate(words)]

    original, boilerplate, word_stream, long_text = (
        random_text(rng, n) for n in (120, 60, 500, 20_000)
    )
    texts = [replace_random_words(original, rng.randrange(5)) for _ in range(150)]
    texts += [boilerplate + random_text(rng, rng.randrange(5, 40)) for _ in range(60)]
    texts += [word_stream[start : start + 100] for start in range(0, 400, 10)]
    texts += [
        long_text,
        replace_random_words(long_text, 300),
        replace_random_words(long_text, 900),
    ]
    for size in (3, 30, 300):
        for extra_words in (0, 1):
            threshold_text = random_text(rng, 4 + size * 4 // 3 + extra_words)
            texts += [threshold_text, threshold_text[: 4 + size]]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A\n b ",
        "b a",
        "é",
        "É",
    ]
    rng.shuffle(texts)
    doc_rows = list(enumerate(texts, start=-5))
    return [
        *doc_rows,
        *doc_rows[:40],
        (3, "A B"),
        (None, "a b"),
        (None, "alone"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "limits", [LinkLimits(), LinkLimits(2, tile_members=25, weight=9000)]
)
def test_components_match_all_pairs_comparison(spark, rows, limits):
    result_df = find_near_duplicates(make_docs_df(spark, rows), limits=limits)
    assert to_multiset(collect_tuples(result_df)) == to_multiset(near_duplicates(rows))


@pytest.fixture
def seats(monkeypatch):
    """Record the number of rows assigned to tasks in each comparison pass."""
    row_counts, original_links = [], Linker._links

    def spy_links(linker, assignments_df):
        row_counts.append(assignments_df.count())
        return original_links(linker, assignments_df)

    monkeypatch.setattr(Linker, "_links", spy_links)
    return row_counts


def test_variants_similar_only_to_original_avoid_all_pairs_comparison(spark, seats):
    rng = random.Random(1)
    original = random_text(rng, 120)
    texts = [original] + [list(original) for _ in range(1500)]
    for index, words in enumerate(texts[1:]):
        for section in range(3):
            words[40 * section + rng.randrange(5, 35)] = f"edit{index}"
    docs_df = make_docs_df(spark, enumerate(map(" ".join, texts)))
    result_df = find_near_duplicates(
        docs_df, limits=LinkLimits(block_members=16, tile_members=50)
    )
    assert set(collect_tuples(result_df, "component_id")) == {(0,)} and max(
        seats
    ) < 10 * len(texts)


def test_templated_pages_avoid_all_pairs_comparison(spark, seats):
    rng = random.Random(2)
    templates = {
        suffix_length: random_text(rng, 104) for suffix_length in (19, 50, 110)
    }
    pages = [
        words + random_text(rng, suffix_length)
        for suffix_length, words in templates.items()
        for _ in range(700)
    ]
    duplicate_to_original = {len(pages) + n: n for n in range(0, len(pages), 7)}
    texts = dict(enumerate(pages)) | {
        duplicate_id: [*pages[n], "again"]
        for duplicate_id, n in duplicate_to_original.items()
    }
    docs_df = make_docs_df(
        spark, ((doc_id, " ".join(words)) for doc_id, words in texts.items())
    )
    result_df = find_near_duplicates(
        docs_df, limits=LinkLimits(block_members=16, tile_members=30)
    )
    assert (
        dict(collect_tuples(result_df.filter("NOT kept"), "doc_id", "component_id"))
        == duplicate_to_original
    )
    assert max(seats) < 10 * len(texts)


def test_pages_with_low_cardinality_slots_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(3)
    comparisons = spark.sparkContext.accumulator(0)
    original_links = Linker._links

    def spy_links(linker, assignments_df):
        original_relation = linker.relation

        def spy_relation(rows, tiles):
            for predicate in original_relation(rows, tiles):
                yield lambda probe, candidates: comparisons.add(
                    len(candidates)
                ) or predicate(probe, candidates)

        assert "text" not in linker.payloads.columns
        return original_links(replace(linker, relation=spy_relation), assignments_df)

    def render_page(choices):
        words = [f"word{position}" for position in range(200)]
        words[8::16] = (
            f"slot{slot}choice{choice}" for slot, choice in enumerate(choices)
        )
        return " ".join(words)

    monkeypatch.setattr(Linker, "_links", spy_links)
    pages = [rng.choices(range(12), k=12) for _ in range(8000)]
    result_df = find_near_duplicates(
        make_docs_df(spark, enumerate(map(render_page, pages)))
    )
    assert 0 < comparisons.value < len(pages) ** 2 / 10

    # Pages share 136 of 196 shingles plus five per matching slot, so seven matches meet the similarity threshold.
    components = [{doc_id} for doc_id in range(len(pages))]
    bitmasks = [
        sum(1 << 12 * slot + choice for slot, choice in enumerate(choices))
        for choices in pages
    ]
    for (left_id, left_mask), (right_id, right_mask) in combinations(
        enumerate(bitmasks), 2
    ):
        if (left_mask & right_mask).bit_count() >= 7:
            for member in (merged := components[left_id] | components[right_id]):
                components[member] = merged
    assert dict(collect_tuples(result_df, "doc_id", "component_id")) == dict(
        enumerate(map(min, components))
    )
    assert result_df.filter("NOT kept").count() > 300


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [(2, "a b"), (1, "A B"), (2, "other"), (3, None), (4, None), (None, "a b")]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "kept", "node", "component_id"
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        collect_tuples(deduplicated_df, "doc_id", "text")
    ) == to_multiset(rows[1:5])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_rejects_sketch_too_small_for_false_negative_rate():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8).values_to_share()


def test_sample_data_matches_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(
        collect_tuples(near_duplicate_groups(spark, sample_dir))
    ) == to_multiset(near_duplicates(rows))
