"""DataFrame helpers shared by several operators. None of them runs Python on the executors.

Temporary columns never collide with the caller's columns, regardless of their names.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from fare_ledger.operators.joins import clear_partitioning
from fare_ledger.operators.numbering import (
    add_group_row_number,
    make_unique_column_name,
)

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def normalized_words(text_col: str) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A to Z."""
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return array_remove(
        split(translate(coalesce(text_col, lit("")), from_chars, to_chars), " "), ""
    )


def row_key(*content_cols: str) -> Column:
    """Build a non-null key that distinguishes documents even if their ids are null or duplicated."""
    hashes = (xxhash64(name) for name in content_cols)
    return struct("doc_id", xxhash64(*hashes).alias("content_hash"))


def unit_hash(*values: Column) -> Column:
    """Hash values to a deterministic, uniformly distributed number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def attach_column(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` by left joining ``lookup_df``, a (key, value) table with unique keys.

    Unmatched rows get null. Adaptive query execution splits skewed keys.
    """
    lookup_key = make_unique_column_name(df, "fact_key")
    return _join(
        df, key, lookup_df.toDF(lookup_key, output_col), lookup_key, "left"
    ).drop(lookup_key)


def exclude_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti join ``df`` on ``key`` against the single column of ``excluded_df``."""
    excluded_key = make_unique_column_name(df, "unwanted_key")
    return _join(
        df, key, excluded_df.toDF(excluded_key).distinct(), excluded_key, "left_anti"
    )


def with_shuffled_index(
    df: DataFrame,
    group: Column,
    id_cols: Sequence[Column],
    output_col: str,
    buckets_per_partition: Column | int = 1,
) -> DataFrame:
    """Add a zero-based row number per group, in a pseudo-random order determined by ``id_cols``.

    ``buckets_per_partition`` affects only load balancing, not the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = unit_hash(*id_cols)
    bucket = floor(sort_key * (buckets_per_partition * num_partitions))
    return add_group_row_number(df, group, bucket, [sort_key, *id_cols], output_col)


def _join(
    left: DataFrame, left_key: Column, right: DataFrame, right_key: str, how: str
) -> DataFrame:
    joined = clear_partitioning(left).join(
        clear_partitioning(right), left_key == col(right_key), how
    )
    return clear_partitioning(joined)
