import random

from pyspark.sql.functions import lit

from fare_ledger.llm import quality
from fare_ledger.llm.queries import quality_verdicts
from tests.llm.brute_force import quality_counts, quality_reasons
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    make_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "a b",
        "É",
        "#",
        "<>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    texts += [" ".join(rng.choices("ab", k=count)) for count in range(30)]
    texts += [*EDGE_CASE_TEXTS, "a " * 30_000, " ".join(random_text(rng, 30_000))]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (0, "the same id", "en", "s"), (None, texts[1], "en", None)]
    result_df = quality.evaluate_quality(make_df(spark, DOCS_SCHEMA, rows))
    assert to_multiset(
        collect_tuples(result_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed")
    ) == to_multiset((doc_id, *quality_counts(text)) for doc_id, text, *_ in rows)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_outlier_thresholds_depend_on_language_and_source(spark):
    rng = random.Random(1)

    def make_text(suffix=""):
        return " ".join(word + suffix for word in random_text(rng, 100))

    suffixes = {("en", "news"): "", ("en", "code"): "|", ("de", "news"): "ungskeit"}
    baseline_rows = [
        (make_text(suffix), *origin)
        for origin, suffix in suffixes.items()
        for _ in range(40)
    ]
    baseline_rows += [(make_text(), "en", None) for _ in range(150)]
    cases = {
        (make_text("|"), "en", "news"): "symbol_share",
        (make_text("|"), "en", "code"): None,
        (make_text("ungskeit"), "en", "news"): "word_length",
        (make_text(), "de", "news"): "word_length",
        (make_text("\nhome\n"), "en", None): "repeated_line_share",
        (make_text() + "\nYes.\nYes.", "en", None): None,
        (make_text("|"), "en", "a rare source"): "symbol_share",
        (make_text("|"), "a rare language", "news"): "symbol_share",
        ("too short", "en", "news"): "short",
        ("again and " * 50, "en", "news"): "repetitive",
    }
    expected_reasons = dict.fromkeys(baseline_rows) | cases
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(expected_reasons)],
    )
    docs_df = with_conflicting_columns(
        docs_df, "n_words", "kept", "quartiles", "unwanted_key"
    )
    assert dict(
        collect_tuples(quality.evaluate_quality(docs_df), "doc_id", "reason")
    ) == dict(enumerate(expected_reasons.values()))
    filtered_df = quality.remove_low_quality(
        docs_df.withColumn("doc_id", lit(None).cast("long"))
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(
        collect_tuples(filtered_df, "text", "lang", "source")
    ) == to_multiset(row for row in expected_reasons if not expected_reasons[row])


def test_rejects_junk_regardless_of_document_count_per_language(spark):
    rng = random.Random(2)
    junk_text = " ".join(f"{word}#$%" for word in random_text(rng, 100))
    rows = [
        (
            " ".join(random_text(rng, 100)) if index else junk_text,
            f"language of {size}",
            "s",
        )
        for size in (1, 2, 5, 29, 30, 31, 100)
        for index in range(size)
    ]
    for corpus in (rows, [row for row in rows if row[1].endswith(" 29")]):
        docs_df = make_df(
            spark, DOCS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(corpus)]
        )
        kept_by_doc_id = dict(
            collect_tuples(quality.evaluate_quality(docs_df), "doc_id", "kept")
        )
        assert kept_by_doc_id == {
            doc_id: text != junk_text for doc_id, (text, *_) in enumerate(corpus)
        }


def test_outlier_filtering_matches_sort_based_reference(spark, sample_dir):
    rng = random.Random(3)
    rows = read_rows(sample_dir, "documents", "text", "lang", "source")
    for _ in range(400):
        suffix, suffix_probability = (
            rng.choice(["|", "ungs", "\nhome\n"]),
            rng.random() ** 3,
        )
        words = (
            word + suffix * (rng.random() < suffix_probability)
            for word in random_text(rng, rng.randrange(300))
        )
        origin = (rng.choice([None, str(int(rng.expovariate(0.4)))]) for _ in range(2))
        rows.append((" ".join(words), *origin))
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    expected_reasons = list(quality_reasons(rows))
    assert len(set(expected_reasons)) == 6
    assert sorted(
        collect_tuples(quality.evaluate_quality(docs_df), "doc_id", "kept", "reason")
    ) == [
        (doc_id, reason is None, reason)
        for doc_id, reason in enumerate(expected_reasons)
    ]


def test_merged_partial_sketches_approximate_exact_quartiles(spark):
    counts_df = spark.range(1, 2001).selectExpr(
        "'en' AS lang", "'s' AS source", "id AS n_words"
    )
    rules = quality.QualityRules(signals=())
    partial_sketches = (
        quality.sketch_signals(counts_df.filter(f"n_words % 2 = {n}"), rules)
        for n in range(2)
    )
    merged = quality.quartiles_by_origin(
        next(partial_sketches).union(next(partial_sketches)), rules
    ).first()
    for estimate, exact in zip(merged.quartiles["n_words"], (500, 1000, 1500)):
        assert exact <= estimate <= 1.02 * exact


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(make_df(spark, DOCS_SCHEMA, [])).count() == 0


def test_sample_counts_match_reference_and_plain_prose_is_kept(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    assert to_multiset(collect_tuples(result_df.drop("kept", "reason"))) == to_multiset(
        (doc_id, *quality_counts(text))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert result_df.filter(
        "NOT (kept OR base_failed) AND n_symbols + n_dup_lines = 0"
    ).isEmpty()
    assert result_df.filter("kept AND n_symbols > 2 * n_words").isEmpty()
