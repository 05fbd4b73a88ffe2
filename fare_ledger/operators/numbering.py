"""Distributed row numbering within groups, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number, struct


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def add_group_row_number(
    df: DataFrame,
    group: Column,
    bucket: Column,
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with consecutive, zero-based row numbers within each group.

    ``bucket`` splits a group into consecutive ranges, each sorted by ``order_by``. Each bucket is
    numbered independently and offset by the row count of earlier buckets, so no task processes a
    whole group. Null group keys form one group, and null buckets sort last. ``df`` is read twice.
    """
    bucket_col = make_unique_column_name(df, "cell")
    offset_col = make_unique_column_name(df, "rows_before")
    bucketed = df.withColumn(
        bucket_col, struct(group.alias("group"), bucket.alias("stretch"))
    )
    running_window = Window.partitionBy(f"{bucket_col}.group").orderBy(
        asc_nulls_last(f"{bucket_col}.stretch")
    )
    offsets = (
        bucketed.groupBy(bucket_col)
        .count()
        .select(
            bucket_col,
            (F.sum("count").over(running_window) - col("count")).alias(offset_col),
        )
    )
    local_index = (
        row_number().over(Window.partitionBy(bucket_col).orderBy(*order_by)) - 1
    )
    return (
        bucketed.join(offsets, bucket_col)
        .withColumn(output_col, col(offset_col) + local_index)
        .drop(bucket_col, offset_col)
    )
