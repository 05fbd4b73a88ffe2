"""Tests for the filter audit and its duplicate detection prepass, using synthetic documents."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, count_if, expr, length, lit, udf

from fare_ledger.llm import filter_audit
from fare_ledger.llm.counting_bloom import CountingBloom, merge_sketches
from fare_ledger.llm.filter_audit import PrepassConfig, audit_filter_orders, count_masks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def apply_filters_sequentially(rows, labels):
    """Yield audit counts per source for every order of the short (S), contains-x (X) and duplicate (C) filters."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )

    def get_failed_filters(doc_id, text):
        rank = float("inf") if doc_id is None else doc_id
        same_text_ids = [
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == (text or "")
        ]
        is_duplicate = any(
            other_id is not None and other_id < rank for other_id in same_text_ids
        )
        failure_flags = (
            text is not None and len(text) < 3,
            "x" in (text or ""),
            is_duplicate,
        )
        return {name for name, fails in zip("SXC", failure_flags) if fails}

    for source in {row[2] for row in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, text, doc_source in rows
            if doc_source == source
        ]
        results, shapley = [], Counter()
        for order in permutations("SXC"):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                failure_sets = [failed for _, failed in docs if name in failed]
                removed_per_label = [
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                )
                results.append(
                    ("".join(order), step, *counts, *removed_per_label, name)
                )
                shapley[name] += len(removed_ids)
        yield from ((source, *row[:-1], shapley[row[-1]], row[-1]) for row in results)


def compute_mask_counts(docs_df, labels_df=None, prepass=PrepassConfig()):
    failure_conditions = [length("text") < 3, col("text").contains("x")]
    return count_masks(docs_df, failure_conditions, col("source"), labels_df, prepass)


@pytest.mark.parametrize(
    ("prepass", "from_files"),
    [
        (PrepassConfig(), False),
        (PrepassConfig(counters_per_text=0.01, hashes_per_pass=70), False),
        (PrepassConfig(hashes_per_pass=90), True),
    ],
)
def test_audit_matches_sequential_filtering_in_every_order(
    spark, tmp_path, prepass, from_files
):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices("abx ", k=rng.randrange(6))) for _ in range(250)
    ]
    doc_ids = [None, None, *range(150)]
    rows = [
        (rng.choice(doc_ids), text, rng.choice(["a", "a", "b", "", None]))
        for text in texts
    ]
    rows += [*rows[:20], (None, "only null", "a"), (None, "only null", "b")]
    labels = [
        (rng.choice(doc_ids), *rng.choices([0, 1, None], k=2)) for _ in range(150)
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    docs_df = with_conflicting_columns(
        docs_df, "mask", "part", "hash", "file", "good", "is_copy", "_metadata"
    )
    if from_files:
        docs_df.repartition(6, "doc_id").write.parquet(f"{tmp_path}/docs")
        docs_df = spark.read.parquet(f"{tmp_path}/docs")
    counts_df = compute_mask_counts(
        docs_df,
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels), "good"),
        prepass,
    )
    assert to_multiset(
        collect_tuples(audit_filter_orders(counts_df, "SXC"))
    ) == to_multiset(apply_filters_sequentially(rows, labels))


def test_derived_input_is_computed_once_across_passes(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    text_udf = udf(
        lambda doc_id: udf_calls.add(1) or f"copy {doc_id % 40}", useArrow=False
    )
    docs_df = spark.range(0, 120, 1, 4).select(
        col("id").alias("doc_id"),
        text_udf("id").alias("text"),
        lit("s").alias("source"),
    )
    counts_df = compute_mask_counts(docs_df, prepass=PrepassConfig(hashes_per_pass=70))
    assert dict(collect_tuples(counts_df, "mask", "documents")) == {0: 40, 4: 80}
    assert udf_calls.value == 120


def test_file_exceeding_candidate_limit_is_read_in_multiple_passes(spark, tmp_path):
    columns = "id AS doc_id", "'copy ' || id % 40 AS text", "'s' AS source"
    spark.range(0, 120, 1, 1).selectExpr(*columns).write.parquet(f"{tmp_path}/docs")
    prepass = PrepassConfig(hashes_per_pass=9, passes_at_once=2)
    counts_df = compute_mask_counts(
        spark.read.parquet(f"{tmp_path}/docs"), prepass=prepass
    )
    assert dict(collect_tuples(counts_df, "mask", "documents")) == {0: 40, 4: 80}


def test_hash_collisions_are_not_flagged_as_duplicates(spark):
    docs_df = make_docs_df(spark, [(1, "one"), (2, "two"), (3, "two")])
    hashed_df = docs_df.withColumns({"file": lit(0), "hash": lit(7).cast("long")})
    with filter_audit.Scratch(spark) as scratch:
        flagged_df = filter_audit._flag_duplicates(hashed_df, PrepassConfig(), scratch)
        assert dict(collect_tuples(flagged_df, "doc_id", "is_copy")) == {
            1: False,
            2: False,
            3: True,
        }


def test_audit_is_additive_and_handles_empty_input(spark):
    docs_df = make_docs_df(spark, [(1, "x"), (2, "long"), (3, "long")]).withColumn(
        "source", lit("s")
    )
    counts_df = compute_mask_counts(docs_df)
    filter_names = ["short", "x", "copy"]
    audit_df, union_audit_df = (
        audit_filter_orders(df, filter_names, " > ")
        for df in (counts_df, counts_df.union(counts_df))
    )
    columns = ["filter_order", "step", "kept", "shapley"]
    assert ("copy > short > x", 1, 2, 6) in collect_tuples(audit_df, *columns)
    expected_df = audit_df.selectExpr("filter_order", "step", "2 * kept", "2 * shapley")
    assert to_multiset(collect_tuples(union_audit_df, *columns)) == to_multiset(
        collect_tuples(expected_df)
    )
    assert (
        audit_filter_orders(
            compute_mask_counts(docs_df.filter("false")), filter_names
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="too many orders"):
        audit_filter_orders(counts_df, "ABCDEFGH")


def test_each_pass_reads_only_assigned_files_without_shuffling_text(spark, tmp_path):
    spark.range(0, 800, 1, 16).selectExpr("id AS hash").write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    hashed_df = docs_df.select("hash", filter_audit._file_id(docs_df).alias("file"))
    candidates_df = filter_audit.materialize(hashed_df)
    prepass = PrepassConfig(hashes_per_pass=500)
    batch_dir = f"{tmp_path}/lots"
    first_df, *other_dfs = filter_audit._scan_candidate_texts(
        candidates_df, hashed_df, prepass, batch_dir
    )
    assert (
        sum(df.count() for df in [first_df, *other_dfs]) == 800 and len(other_dfs) >= 2
    )
    scan_counts = Counter(
        path for df in [first_df, *other_dfs] for path in df.inputFiles()
    )
    assert {
        scan_counts[path] for path in scan_counts.keys() - docs_df.inputFiles()
    } == {1}
    assigned_files = {value // 50 for (value,) in collect_tuples(first_df, "hash")}
    for file_index, path in enumerate(sorted(tmp_path.glob("docs/*.parquet"))):
        if file_index not in assigned_files:
            path.write_bytes(b"")
    assert "Exchange" not in get_final_plan(first_df).partition("BroadcastExchange")[0]


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    value_col = expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN id % 15000 ELSE id END"
    )
    df = spark.range(0, 30_000, 1, 7)
    bloom = CountingBloom.sized_for(30_000)
    sketch_df = bloom.sketch(df, value_col)
    flagged_df = bloom.flag_possible_repeats(df, value_col, sketch_df, "suspect")
    candidate_counts = dict(
        collect_tuples(flagged_df.groupBy(col("id") % 3).agg(count_if("suspect")))
    )
    assert (
        candidate_counts[0] == candidate_counts[1] == 10_000
        and candidate_counts[2] < 100
    )

    left_sketch_df, right_sketch_df = (
        bloom.sketch(df.filter(predicate), value_col)
        for predicate in ("id < 9000", "id >= 9000")
    )
    assert to_multiset(
        collect_tuples(merge_sketches(left_sketch_df.union(right_sketch_df)))
    ) == to_multiset(collect_tuples(sketch_df))
    assert sketch_df.count() == sketch_df.select("block").distinct().count()
