"""As-of lookups that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit


def find_nearest_marks(
    probes: DataFrame, marks: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Find the backward and forward as-of matches for each distinct key and time in ``probes``.

    ``marks`` has the keys, the time column and a ``mark`` column; ties on time resolve to the
    smallest mark. The result has the keys, the time column, and ``before`` and ``after`` structs of
    ``at`` and ``mark``, which are null when there is no match. An exact time match populates both.

    Rows are first aggregated to one per key and timestamp, then searched within each day. Matches
    on other days come from a daily aggregate. A window partition therefore holds at most one day's
    timestamps or one key's days, regardless of how many rows the key has.
    """
    time_keys = [*keys, time_col]
    day_keys = [*keys, "day"]
    timeline = (
        probes.select(*time_keys, lit(True).alias("probed"))
        .unionByName(marks.select(*time_keys, "mark"), allowMissingColumns=True)
        .filter(" AND ".join(f"{column} IS NOT NULL" for column in time_keys))
        # A non-nullable day avoids the join's inferred null filter, so both branches share a shuffle.
        .withColumn("day", expr(f"coalesce(unix_date(date({time_col})), 0)"))
        .groupBy(*day_keys, time_col)
        .agg(F.min("mark").alias("mark"), bool_or("probed").alias("probed"))
        .withColumn(
            "mark", expr(f"IF(mark IS NULL, NULL, struct({time_col} AS at, mark))")
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    cross_day_window = f"IGNORE NULLS OVER ({partition_clause} ORDER BY day)"
    intraday_window = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join(day_keys)} ORDER BY {time_col})"
    )
    cross_day_matches = (
        timeline.groupBy(*day_keys)
        .agg(
            F.min("mark").alias("first_mark"),
            F.max("mark").alias("last_mark"),
            bool_or("probed").alias("probed"),
        )
        .withColumn("earlier", expr(f"lag(last_mark) {cross_day_window}"))
        .withColumn("later", expr(f"lead(first_mark) {cross_day_window}"))
        .filter("probed")
        .select(*day_keys, "earlier", "later")
    )
    return (
        timeline.withColumn("before", expr(f"lag(mark) {intraday_window}"))
        .withColumn("after", expr(f"lead(mark) {intraday_window}"))
        .filter("probed")
        .join(cross_day_matches, day_keys)
        .selectExpr(
            *time_keys,
            "coalesce(mark, before, earlier) AS before",
            "coalesce(mark, after, later) AS after",
        )
    )
