"""Joins that tolerate key skew on either side.

The right side is first reduced to one row per key, mostly by partial aggregation before the
shuffle. For a stored table with nearly unique keys, that would add a shuffle for no benefit, so
only the hot keys detected by sampling are reduced. Adaptive query execution (AQE) splits hot keys
on the left side across tasks. A side is broadcast only if Spark estimates it to be small enough or
its row count is bounded.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    try_subtract,
    xxhash64,
)
from pyspark.sql.types import IntegralType

MAX_BROADCAST_KEYS = 1_000_000

_MAX_HOT_KEYS = 10_000
_SAMPLE_FRACTION = 0.001
_HOT_KEY_SAMPLE_THRESHOLD = 5
_MAX_RANGES = 32
_SPANS_PER_DOUBLING = 4096
_MAX_PROBES_PER_STORED_KEY = 16
_NO_PARTITION_LIMIT = 2**31 - 1
_COPIES_PER_BLOCK = 1_000_000
_COPIES_PER_CHUNK = 100


def clear_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the existing partitioning from the planner without shuffling any rows.

    Spark reuses a partitioning wherever it can. But it does not split a skewed join whose
    partitioning comes from an aggregate or is reused by one, and a finer grouping that reuses a
    coarser partitioning inherits its skew.
    """
    return rows.coalesce(_NO_PARTITION_LIMIT)


def avoid_broadcast_if_large(table: DataFrame) -> DataFrame:
    """Prevent the next join from broadcasting a large stored table, even after an aggregation.

    This triggers a row count. Spark's own estimate uses file sizes, and millions of rows may
    compress to a few megabytes.
    """
    return table.hint("merge") if table.count() > MAX_BROADCAST_KEYS else table


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must be unique on ``keys``. Null keys never match."""
    joined = clear_partitioning(
        clear_partitioning(rows).join(clear_partitioning(lookup), list(keys), how)
    )
    return joined.selectExpr(
        *rows.columns, *(c for c in joined.columns if c not in rows.columns)
    )


def present_in(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], nearly_unique: bool = False
) -> DataFrame:
    """Return the rows whose keys occur in ``others`` (left semi join).

    Set ``nearly_unique`` to save a shuffle if ``others`` is cheap to read and rarely repeats a key.
    """
    return lookup_join(
        rows, select_skew_safe_keys(others, keys, nearly_unique), keys, "left_semi"
    )


def absent_from(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], nearly_unique: bool = False
) -> DataFrame:
    """Return the complement of :func:`present_in` (left anti join), including null-key rows."""
    return lookup_join(
        rows, select_skew_safe_keys(others, keys, nearly_unique), keys, "left_anti"
    )


def find_hot_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return a bounded local DataFrame of keys with thousands of rows, or ``None`` if none exist.

    Detection is based on a sample, so it may influence the plan but must never affect the result.
    """
    table = table.select(*keys)
    sample_counts = (
        table.sample(_SAMPLE_FRACTION, seed=0).dropna().groupBy(*keys).count()
    )
    ranked = sample_counts.filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD).orderBy(
        desc("count")
    )
    hot_keys = ranked.limit(_MAX_HOT_KEYS).drop("count").toArrow()
    return (
        table.sparkSession.createDataFrame(hot_keys, table.schema)
        if hot_keys.num_rows
        else None
    )


def flag_presence(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add the boolean column ``flag``, indicating whether the row's keys occur in ``others``."""
    distinct_keys = others.select(*keys).distinct().withColumn(flag, lit(True))
    return lookup_join(rows, distinct_keys, keys).withColumn(
        flag, col(flag).isNotNull()
    )


def count_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add the column ``name`` with the number of rows in ``others`` that match on ``keys``."""
    counts = others.groupBy(*keys).agg(count("*").alias(name))
    return lookup_join(rows, counts, keys).fillna(0, name)


def prune_to_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune a large table to the keys of a small batch, without a shuffle.

    This is only an optimization for a subsequent join. For an integer key, range filters are pushed
    down to the scan. The batch is counted, then broadcast as one 8-byte hash per row; if it has too
    many rows, only the range filters apply.
    """
    if isinstance(batch.schema[key].dataType, IntegralType):
        table = prune_to_key_ranges(table, batch, key)
    if batch.count() > MAX_BROADCAST_KEYS:
        return table
    hashes = batch.select(xxhash64(key).alias("key_hash"))
    return table.join(broadcast(hashes), xxhash64(key) == col("key_hash"), "left_semi")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return rows whose keys may be in a stored batch (``semi``) or definitely are not (``anti``).

    This is only an optimization for a subsequent join and does not shuffle the table. It broadcasts
    a bitmap of bounded size, so the batch may be of any size, although larger batches produce more
    false positives. Null counts as a key value, and the key types must match on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {MAX_BROADCAST_KEYS})")
    bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap = batch.groupBy(word_index.alias("word_no")).agg(
        bit_or(bit_mask).alias("word")
    )
    is_set = (word_index == col("word_no")) & (bit_mask.bitwiseAND(col("word")) != 0)
    return table.join(broadcast(bitmap), is_set, how)


def prune_to_key_ranges(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a table sorted by an integer key so its scan skips the batch's widest key gaps.

    The batch may be of any size: logarithmic binning maps all integers to half a million spans.
    """
    log_bin = expr(f"floor(asinh({key}) / ln(2) * {_SPANS_PER_DOUBLING})")
    spans = batch.groupBy(log_bin).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    return table.filter(build_range_filter(col(key), spans.select("low", "high")))


def probe_bucketed_keys(
    rows: DataFrame, bucketed_keys: DataFrame, how: str
) -> DataFrame:
    """Return the rows' non-null keys that are in (``semi``) or not in (``anti``) a bucketed table.

    The result may contain duplicates, but hot keys are deduplicated because Spark cannot split a
    bucket. Only the probe keys are shuffled, unless they outnumber the stored keys so heavily that
    the bucket count would limit parallelism.
    """
    keys = bucketed_keys.columns
    probes = clear_partitioning(
        select_skew_safe_keys(rows.dropna(subset=keys), keys, nearly_unique=True)
    )
    if estimate_size_bytes(
        rows.select(*keys)
    ) > _MAX_PROBES_PER_STORED_KEY * estimate_size_bytes(bucketed_keys):
        bucketed_keys = clear_partitioning(bucketed_keys)
    return probes.join(bucketed_keys, keys, how)


def build_range_filter(value: Column, spans: DataFrame) -> Column:
    """Build a pushdown predicate that tests ``value`` against :func:`compute_covering_ranges`."""
    data_type = spans.schema["low"].dataType
    ranges = (
        (lit(str(bound)).cast(data_type) for bound in bounds)
        for bounds in compute_covering_ranges(spans)
    )
    return any_of(value.between(low, high) for low, high in ranges)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; the result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def compute_covering_ranges(spans: DataFrame) -> list[tuple]:
    """Merge (``low``, ``high``) spans into a bounded number of ranges, split at the widest gaps.

    The spans are processed in a single task, so the caller must limit their number.
    """
    preceding_window = Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        spans.dropna()
        .distinct()
        .select(
            "low",
            F.max("high").over(preceding_window).alias("high_before"),
            F.max("high").over(Window.partitionBy()).alias("highest"),
        )
        .filter("high_before IS NULL OR high_before < low")
        .orderBy(isnotnull("high_before"), try_subtract("high_before", "low"))
        .limit(_MAX_RANGES)
    )
    sorted_gaps = sorted(gaps.collect())
    upper_bounds = [gap.high_before for gap in sorted_gaps[1:]] + [
        gap.highest for gap in sorted_gaps[:1]
    ]
    return [(gap.low, high) for gap, high in zip(sorted_gaps, upper_bounds)]


def find_duplicate_key_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose non-null keys occur more than once."""
    duplicate_keys = rows.groupBy(*keys).count().filter("count > 1").drop("count")
    return lookup_join(rows, duplicate_keys, keys, "left_semi")


def skew_safe_left_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a stored table with non-unique keys.

    Identical right-side rows with a hot key are collapsed before the join and expanded afterwards.
    """
    columns = [*rows.columns, *others.drop(*keys).columns]
    hot_keys = find_hot_keys(others, keys)
    if hot_keys is None:
        return rows.join(others, list(keys), "left").select(*columns)
    skewed, non_skewed = (
        others.join(broadcast(hot_keys), list(keys), how) for how in ("semi", "anti")
    )
    collapsed = skewed.groupBy(*others.columns).agg(count("*").alias("copies"))
    joined = rows.join(
        non_skewed.unionByName(collapsed, allowMissingColumns=True), list(keys), "left"
    )
    return repeat_rows(joined.fillna(1, "copies"), "copies").select(*columns)


def skew_safe_except_all(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Compute ``exceptAll``, spreading the copies of heavily duplicated rows across tasks."""
    signed = rows.withColumn("sign", lit(1)).unionByName(
        others.withColumn("sign", lit(-1))
    )
    net_counts = (
        signed.groupBy(*rows.columns)
        .agg(F.sum("sign").alias("copies"))
        .filter("copies > 0")
    )
    return repeat_rows(net_counts, "copies")


def repeat_rows(
    rows: DataFrame, count_column: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Replicate each row by the positive count in ``count_column``, optionally sorting the result.

    This replaces the fan-out of a join. Copies are shuffled as chunks and exploded only after the
    final shuffle, so a row with a very high count is spread across tasks.
    """

    def split_chunks(chunks: DataFrame, size: int | str, step: int) -> DataFrame:
        offsets = expr(
            f"sequence(copy_no, least(copy_no + {size}, {count_column}) - 1, {step})"
        )
        return chunks.withColumn("copy_no", explode(offsets))

    chunks = split_chunks(
        rows.withColumn("copy_no", expr("0L")), count_column, _COPIES_PER_BLOCK
    )
    chunks = split_chunks(chunks, _COPIES_PER_BLOCK, _COPIES_PER_CHUNK)
    chunks = (
        chunks.orderBy(*order_by, "copy_no") if order_by else chunks.hint("rebalance")
    )
    return split_chunks(chunks, _COPIES_PER_CHUNK, 1).drop(count_column, "copy_no")


def select_skew_safe_keys(
    table: DataFrame, keys: Sequence[str], nearly_unique: bool
) -> DataFrame:
    """Select every key at least once, deduplicating enough that no key can overload a task."""
    table = table.select(*keys)
    if not nearly_unique:
        return table.distinct()
    hot_keys = None if fits_in_one_task(table) else find_hot_keys(table, keys)
    return (
        table
        if hot_keys is None
        else table.join(broadcast(hot_keys), list(keys), "anti").union(hot_keys)
    )


def fits_in_one_task(table: DataFrame) -> bool:
    """Check whether the table fits in the advisory partition size, making key skew harmless."""
    spark = table.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return estimate_size_bytes(table) <= advisory_bytes


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, based on its source files."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
