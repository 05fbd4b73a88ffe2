"""Point-in-interval range joins that avoid comparing every timestamp with every range.

A keyed join with a range condition is quadratic for a key with many rows and many ranges. Instead,
each range is split into a few aligned cells (seconds, minutes, hours, days and longer), each timestamp
is assigned to one cell per width, and one side is pre-aggregated per cell before an equi-join.

``ranges`` must contain the join key and inclusive, whole-second bounds ``starts_at`` and ``ends_at``.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, explode, floor

from fare_ledger.functions.times import DAY, HOUR, MINUTE, epoch_seconds, floor_to
from fare_ledger.operators.joins import lookup_join, avoid_broadcast_if_large
from fare_ledger.workspace import materialize

# Widths are in ticks: one tick per whole second, and one for the open interval up to the next.
_CELL_WIDTHS = (
    1,
    *(2 * s for s in (MINUTE, HOUR, DAY, 32 * DAY, 32**2 * DAY, 32**3 * DAY)),
)


def filter_within_ranges(
    df: DataFrame, ranges: DataFrame, key: str, time: str, range_id: str
) -> DataFrame:
    """Return distinct rows within any range for their key, with the smallest matching ``range_id``."""
    join_keys = [key, "width", "cell"]
    tiles = _tile_ranges(ranges, key, range_id)
    min_range_per_cell = (
        avoid_broadcast_if_large(tiles)
        .groupBy(*join_keys)
        .agg(F.min(range_id).alias(range_id))
    )
    return (
        lookup_join(
            _assign_cells(df, tiles, key, time), min_range_per_cell, join_keys, "inner"
        )
        .groupBy(*df.columns)
        .agg(F.min(range_id).alias(range_id))
    )


def sum_per_range(
    df: DataFrame,
    ranges: DataFrame,
    key: str,
    time: str,
    range_id: str,
    sums: Sequence[str],
) -> DataFrame:
    """Sum the ``sums`` columns over the same-key rows in each range, omitting ranges with no rows."""
    join_keys = [key, "width", "cell"]
    sum_exprs = [F.sum(column).alias(column) for column in sums]
    tiles = _tile_ranges(ranges, key, range_id)
    cell_totals = (
        _assign_cells(df, tiles, key, time).groupBy(*join_keys).agg(*sum_exprs)
    )
    return (
        lookup_join(avoid_broadcast_if_large(tiles), cell_totals, join_keys, "inner")
        .groupBy(range_id)
        .agg(*sum_exprs)
    )


def _to_tick(time: str) -> Column:
    seconds = epoch_seconds(col(time))
    return (floor(seconds) + ceil(seconds)).cast("bigint")


def _tile_ranges(ranges: DataFrame, key: str, range_id: str) -> DataFrame:
    """Split each range into non-overlapping aligned cells, using the widest cells that fit."""
    width_pairs_sql = ", ".join(
        f"({fine}L, {coarse}L)" for fine, coarse in pairwise([*_CELL_WIDTHS, 2**60])
    )

    def build_cells_sql(start: str, stop: str) -> str:
        return (
            f"IF({start} < {stop}, sequence({start}, {stop} - width, width), array())"
        )

    # Materialize so that broadcast decisions use the size of the tiles rather than the input ranges.
    return materialize(
        ranges.withColumns(
            {"low": _to_tick("starts_at"), "high": _to_tick("ends_at") + 1}
        )
        .selectExpr(
            key,
            range_id,
            "low",
            "high",
            f"inline(array({width_pairs_sql})) AS (width, wider)",
        )
        .selectExpr(
            "*",
            "low + pmod(-low, width) AS head",
            "high - pmod(high, width) AS tail",
            "least(low + pmod(-low, wider), tail) AS head_end",
            "greatest(high - pmod(high, wider), head_end) AS tail_start",
        )
        .selectExpr(
            key,
            range_id,
            "width",
            f"explode({build_cells_sql('head', 'head_end')} || {build_cells_sql('tail_start', 'tail')}) AS cell",
        )
    )


def _assign_cells(df: DataFrame, tiles: DataFrame, key: str, time: str) -> DataFrame:
    """Explode each row by the tile widths used for its key, adding the cell containing its timestamp."""
    widths = tiles.groupBy(key).agg(collect_set("width").alias("widths"))
    return (
        lookup_join(df, widths, [key], "inner")
        .withColumn("width", explode("widths"))
        .withColumn("cell", floor_to(_to_tick(time), col("width")))
    )
