"""Audit what each filter removes under every possible filter order.

Every filter is evaluated on every document, producing a bitmask of failures. Document counts per
mask are additive across any partitioning of the corpus and are sufficient to evaluate all orders.

The last filter rejects exact duplicates. A counting Bloom filter over the text hashes rules out
texts that are definitely unique. Only the remaining candidates are shuffled, to find the minimum id
per full text, so neither false positives nor hash collisions can mark a unique text as a duplicate.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, permutations
from math import ceil, factorial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fare_ledger.llm.counting_bloom import CountingBloom
from fare_ledger.llm.frames import attach_column
from fare_ledger.operators.joins import lookup_join
from fare_ledger.session import run_concurrently
from fare_ledger.workspace import Scratch, materialize, escape_glob

# Seven filters have 5,040 permutations, which yields 35,280 rows per part.
MAX_FILTERS = 7

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, bit: int, earlier: int>>"


@dataclass(frozen=True)
class PrepassConfig:
    """Performance settings for duplicate detection. None of them affects the results.

    ``counters_per_text`` sizes the Bloom filter. The 8-byte hashes of duplicate candidates are
    broadcast-joined to their source files, in passes of up to about ``hashes_per_pass`` hashes. Up
    to ``passes_at_once`` passes run concurrently, each with its own broadcast.
    """

    counters_per_text: float = 16
    hashes_per_pass: int = 4_000_000
    passes_at_once: int = 2


def count_masks(
    docs: DataFrame,
    failures: Sequence[Column],
    part: Column,
    labels: DataFrame | None = None,
    prepass: PrepassConfig = PrepassConfig(),
) -> DataFrame:
    """Count rows of ``doc_id`` and ``text``, grouped by ``part`` and failure ``mask``.

    Bit i is set if ``failures[i]`` is true; null counts as false. The next bit is set if a smaller
    id in any part has the same text. Returns the ``documents`` count, plus ``good`` and ``toxic``:
    the documents with ``quality`` or ``toxic`` equal to 1 in any ``labels`` row for their ``doc_id``.

    Null text is treated as empty, and a text must fit in one task. Null ids sort last and have no
    labels. Repeated rows are each counted, and rows tied for a text's minimum id are not flagged as
    duplicates. Unreferenced columns are ignored, and empty input yields empty output. Input without
    file metadata is materialized first so that it is computed only once.
    """
    bits = (
        when(failure, 1 << bit).otherwise(0) for bit, failure in enumerate(failures)
    )
    text = coalesce("text", lit(""))
    columns = [
        col("doc_id"),
        part.alias("part"),
        sum(bits, lit(0)).alias("mask"),
        xxhash64(text).alias("hash"),
        text.alias("text"),
    ]
    with Scratch(docs.sparkSession) as scratch:
        evaluated = _with_file_ids(docs, columns, scratch)
        flagged = _with_labels(_flag_duplicates(evaluated, prepass, scratch), labels)
        mask = col("mask") + when(col("is_copy"), 1 << len(failures)).otherwise(0)
        return materialize(
            flagged.groupBy("part", mask.alias("mask")).agg(
                count("*").alias("documents"),
                count_if("good").alias("good"),
                count_if("toxic").alias("toxic"),
            )
        )


def audit_filter_orders(
    counts: DataFrame, filter_names: Sequence[str], separator: str = ""
) -> DataFrame:
    """Summarize any union of :func:`count_masks` results by ``part``, ``filter_order`` and ``step``.

    ``filter_names`` lists the filters in mask bit order; ``filter`` is the one applied at the step.
    The metrics count documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing it but
    already removed) and ``unique_fails`` (failing only it), plus ``good_lost`` and ``toxic_lost``
    among those removed. ``shapley`` sums the filter's removals over all orders.
    """
    if len(filter_names) > MAX_FILTERS:
        raise ValueError(f"{len(filter_names)} filters have too many orders to list")
    metrics = ["documents", "good", "toxic"]
    counts_by_part = (
        counts.groupBy("part", "mask")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .groupBy("part")
        .agg(collect_list(struct("mask", *metrics)).alias("tallies"))
    )

    def sum_if(alias: str, condition: str, metric: str = "t.documents") -> str:
        return f"aggregate(tallies, 0L, (sum, t) -> sum + IF({condition}, {metric}, 0)) AS {alias}"

    fails = "t.mask & bit != 0"
    already_removed = "t.mask & earlier != 0"
    removed = f"{fails} AND NOT {already_removed}"
    # Each filter that a document fails is the first to reject it in an equal share of the orders.
    shapley_share = (
        f"t.documents * ({factorial(len(filter_names))} DIV bit_count(t.mask))"
    )
    steps = from_json(
        lit(json.dumps(list(_generate_steps(filter_names, separator)))), _STEPS_SCHEMA
    )
    return counts_by_part.select("*", inline(steps)).selectExpr(
        "part",
        "filter_order",
        "step",
        sum_if("kept", f"NOT {fails} AND NOT {already_removed}"),
        sum_if("removed", removed),
        sum_if("redundant", f"{fails} AND {already_removed}"),
        sum_if("unique_fails", "t.mask = bit"),
        sum_if("good_lost", removed, "t.good"),
        sum_if("toxic_lost", removed, "t.toxic"),
        sum_if("shapley", fails, shapley_share),
        "filter",
    )


def _generate_steps(filter_names: Sequence[str], separator: str) -> Iterator[dict]:
    for order in permutations(range(len(filter_names))):
        for step, filter_index in enumerate(order):
            yield {
                "filter_order": separator.join(filter_names[i] for i in order),
                "step": step + 1,
                "filter": filter_names[filter_index],
                "bit": 1 << filter_index,
                "earlier": sum(1 << i for i in order[:step]),
            }


def _flag_duplicates(
    docs: DataFrame, prepass: PrepassConfig, scratch: Scratch
) -> DataFrame:
    """Add the ``is_copy`` duplicate flag and drop the ``text`` column."""
    df = scratch.store(docs.drop("text"))
    text_hash = col("hash")
    bloom = CountingBloom.sized_for(df.count(), prepass.counters_per_text)
    sketch = scratch.store(bloom.sketch(df, text_hash))
    probed = scratch.store(
        bloom.flag_possible_repeats(df, text_hash, sketch, "is_copy")
    )
    unique = probed.filter("NOT is_copy")
    candidates = probed.filter("is_copy")
    passes = _scan_candidate_texts(candidates, docs, prepass, scratch.new_path())
    if (min_ids := _min_ids_across_passes(passes, prepass, scratch)) is None:
        return unique
    join_key = struct("hash", "doc_id")
    originals = min_ids.select(join_key, lit(False)).distinct()
    verified = attach_column(candidates.drop("is_copy"), join_key, originals, "is_copy")
    return unique.unionByName(verified.fillna(True, "is_copy"))


def _min_id_per_text(texts: DataFrame) -> DataFrame:
    return texts.groupBy("hash", "text").agg(F.min("doc_id").alias("doc_id"))


def _min_ids_across_passes(
    passes: Iterator[DataFrame], prepass: PrepassConfig, scratch: Scratch
) -> DataFrame | None:
    """Return the minimum id per text across all passes, or None if there are no passes.

    Partial results go to one directory so the query plan does not grow with the number of passes.
    """
    output_dir, num_completed = scratch.new_path(), 0
    for batch in batched(map(_min_id_per_text, passes), prepass.passes_at_once):
        spark, indexed = batch[0].sparkSession, enumerate(batch, start=num_completed)
        run_concurrently(
            spark,
            *(partial(scratch.store, ids, f"{output_dir}/{n}") for n, ids in indexed),
        )
        num_completed += len(batch)
    if not num_completed:
        return None
    min_ids = spark.read.parquet(escape_glob(output_dir), recursiveFileLookup=True)
    return _min_id_per_text(min_ids) if num_completed > 1 else min_ids


def _scan_candidate_texts(
    candidates: DataFrame, docs: DataFrame, prepass: PrepassConfig, staging_dir: str
) -> Iterator[DataFrame]:
    """Yield each pass's duplicate candidates via a broadcast semi join, so no other text is shuffled.

    Files are hashed into buckets, and candidate hashes are written to the new ``staging_dir``,
    partitioned by bucket. A pass reads only its bucket's texts and hashes, so each is read once
    overall. Only a bucket with too many candidates, e.g. from one huge file, takes several passes.
    """
    candidate_hashes = candidates.select("file", "hash").distinct()
    num_buckets = 2 * candidate_hashes.count() // prepass.hashes_per_pass + 1
    bucket = pmod("file", lit(num_buckets))
    bucketed = candidate_hashes.select("hash", bucket.alias("lot"))
    bucketed.hint("rebalance", "lot").write.partitionBy("lot").parquet(staging_dir)
    spark = docs.sparkSession
    staging_dir = escape_glob(staging_dir)
    bucket_sizes = (
        spark.read.schema(bucketed.schema).parquet(staging_dir).groupBy("lot").count()
    )
    for bucket_id, size in bucket_sizes.collect():
        bucket_hashes = spark.read.schema("hash long").parquet(
            f"{staging_dir}/lot={bucket_id}"
        )
        num_passes = ceil(size / prepass.hashes_per_pass)
        for pass_index in range(num_passes):
            hashes = broadcast(
                bucket_hashes.filter(pmod("hash", lit(num_passes)) == pass_index)
            )
            yield docs.filter(bucket == bucket_id).join(hashes, "hash", "left_semi")


def _with_file_ids(
    docs: DataFrame, columns: Sequence[Column], scratch: Scratch
) -> DataFrame:
    """Select ``columns`` and a ``file`` id, writing to scratch first if file metadata is missing."""
    try:
        file_id = _file_id(docs)
    except AnalysisException:
        stored = scratch.store(docs.select(*columns))
        return stored.withColumn("file", _file_id(stored))
    return docs.select(*columns, file_id.alias("file"))


def _file_id(docs: DataFrame) -> Column:
    """Hash each row's source file path into an id that scans can use for file pruning."""
    return xxhash64(docs.metadataColumn("_metadata")["file_path"])


def _with_labels(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return df.withColumns({"good": lit(False), "toxic": lit(False)})
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    return lookup_join(df, doc_labels, ["doc_id"])
