"""Count each key's marks by distance from a query point, without a pairwise join.

The count within a radius is the difference of two prefix sums, so each point needs two lookups per
radius regardless of how many marks its key has. Marks are integers and are also aggregated with
XOR, which is invertible like a sum. When a count is one, the XOR identifies the mark.

Points and marks are co-partitioned in a single shuffle. Skewed keys are split across tasks into
bins (the ``stretch`` column), each carrying the totals of all preceding and following bins.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    isnull,
    lag,
    lit,
    posexplode,
    struct,
    try_subtract,
    when,
)

from fare_ledger.workspace import materialize

# An entry is a point or a mark. Sampling affects only the execution plan, never the result.
ENTRIES_PER_TASK = 200_000
ENTRIES_PER_STRETCH = 50_000
SAMPLED_SHARE = 0.001

# A bin holds one key's positions that share the same high bits; 32 bits span about 71 minutes in
# microseconds. This minimum width limits the number of bins for a key with one dense burst.
_MIN_BITS_PER_BIN = 32
_BIN_KEYS = ["subset", "key", "stretch"]


@dataclass(frozen=True)
class SubsetSpec:
    """Specification of overlapping subsets of each key's marks, exploded only after the shuffle.

    For each ``kind`` in the array ``kinds``, an entry belongs to the subset identified by the bigint
    ``name``, or to none if that is null. A point's tallies in that subset are added to each positive
    ``label`` in the array ``shares`` and subtracted from each negated one. Results are summed over
    points grouped by the ``per`` columns, and no sum may be negative.
    """

    kinds: Column
    name: Column
    shares: Column
    per: Sequence[str]


def distance_band(distance: Column, radii: Sequence[int]) -> Column:
    """Return the band index of a distance: the number of radii it exceeds."""
    return sum(((distance > radius).cast("int") for radius in radii), lit(0))


def tally_aggregates() -> list[Column]:
    """Return aggregate expressions that merge tallies. Negate a tally's ``count`` to subtract it."""
    return [F.sum("count").alias("count"), bit_xor("mark").alias("mark")]


def tally_by_distance(
    points: DataFrame,
    marks: DataFrame,
    radii: Sequence[int],
    subsets: SubsetSpec | None = None,
) -> DataFrame:
    """Compute ``tallies`` of marks for each distinct ``key`` and integer ``at`` in ``points``.

    ``marks`` needs ``key``, ``at`` and ``mark``, and ``radii`` must be ascending. Each non-empty
    :func:`distance_band` gets a tally of ``band``, ``count`` and ``mark``. None of these may be null.
    With ``subsets``, rows are keyed by its ``per`` columns and ``label`` instead. Both inputs are
    read three times.
    """
    if subsets is None:
        points = points.select("key", "at").distinct()
        subsets = SubsetSpec(lit([0]), expr("0L"), lit([1]), ["key", "at"])
    marks = marks.withColumns({"count": expr("1L"), "is_point": lit(False)})
    entries = points.withColumn("is_point", lit(True)).unionByName(marks, True)
    sample = materialize(entries.select("key", "at").sample(SAMPLED_SHARE, seed=0))
    entries = _assign_bins(entries, sample, radii)
    boundary_totals = _summarize_outside_bins(
        _explode_subsets(entries.filter("bits IS NOT NULL"), subsets)
    )

    # Entries are exploded after the shuffle, so Spark must not size partitions by shuffle bytes.
    num_partitions = ceil(sample.count() / SAMPLED_SHARE / ENTRIES_PER_TASK)
    num_partitions = max(
        num_partitions, points.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = entries.unionByName(boundary_totals, True).repartition(
        num_partitions, "key", "stretch"
    )
    tally_keys = [*subsets.per, "label", "band"]
    return (
        _count_bands_by_running_totals(_explode_subsets(partitioned, subsets), radii)
        .withColumn("share", explode(subsets.shares))
        .withColumns(
            {"label": F.abs("share"), "count": expr("IF(share > 0, count, -count)")}
        )
        # Pre-aggregate to reduce the shuffle, since most contributions cancel out within a bin.
        .groupBy(*dict.fromkeys(["key", "stretch", *tally_keys]))
        .agg(*tally_aggregates())
        .filter("count != 0 OR mark != 0")
        .select(*tally_keys, "count", "mark")
        .repartition(num_partitions, *subsets.per)
        .groupBy(*tally_keys)
        .agg(*tally_aggregates())
        .filter("count > 0")
        .groupBy(*subsets.per, "label")
        .agg(collect_list(struct("band", "count", "mark")).alias("tallies"))
    )


def _bin_index_sql(offset: int) -> str:
    return f"coalesce(shiftright(at + {offset}L, bits), 0L)"


def _assign_bins(
    entries: DataFrame, sample: DataFrame, radii: Sequence[int]
) -> DataFrame:
    """Assign entries to bins, replicating each point to the bins containing its radius boundaries.

    ``bits`` is set only for skewed keys. It is the log2 bin width, sized for the key's peak density.
    """
    samples_per_bin = ceil(ENTRIES_PER_STRETCH * SAMPLED_SHARE)
    span = try_subtract(
        "at", lag("at", samples_per_bin).over(Window.partitionBy("key").orderBy("at"))
    )
    bits = expr(f"greatest(int(log2(min(span))), {_MIN_BITS_PER_BIN}) AS bits")
    skewed_keys = (
        sample.withColumn("span", span)
        .filter("span IS NOT NULL")
        .groupBy("key")
        .agg(bits)
    )
    point_bins_sql = ", ".join(
        map(_bin_index_sql, [0, *radii, *(-radius - 1 for radius in radii)])
    )
    bins = expr(
        f"IF(is_point, array_distinct(array({point_bins_sql})), array({_bin_index_sql(0)}))"
    )
    return (
        entries.join(broadcast(skewed_keys), "key", "left")
        .withColumn("stretch", explode(bins))
        .withColumn("subset", expr("bigint(NULL)"))
    )


def _explode_subsets(entries: DataFrame, subsets: SubsetSpec) -> DataFrame:
    """Explode each entry into one row per subset it belongs to, unless ``subset`` is already set."""
    return (
        entries.withColumn("kind", explode_outer(when(isnull("subset"), subsets.kinds)))
        .withColumn("subset", coalesce("subset", subsets.name))
        .filter("subset IS NOT NULL")
    )


def _summarize_outside_bins(entries: DataFrame) -> DataFrame:
    """For each bin with points, aggregate all earlier and all later marks into two synthetic marks."""

    def window_totals_sql(frame_start: str, frame_end: str) -> str:
        frame = f"OVER (PARTITION BY subset, key ORDER BY stretch ROWS BETWEEN {frame_start} AND {frame_end})"
        return f"""
            struct(coalesce(sum(count) {frame}, 0L) AS count,
                   coalesce(bit_xor(mark) {frame}, 0L) AS mark)
        """

    boundary_marks_sql = """
        stack(2, shiftleft(stretch, bits), so_far.count - count, so_far.mark ^ mark,
                 shiftleft(stretch + 1, bits), whole.count - so_far.count, whole.mark ^ so_far.mark)
    """
    return (
        entries.groupBy(*_BIN_KEYS, "bits")
        .agg(*tally_aggregates(), F.max("is_point").alias("has_points"))
        .fillna(0, ["count", "mark"])
        .selectExpr(
            "*",
            f"{window_totals_sql('UNBOUNDED PRECEDING', 'CURRENT ROW')} AS so_far",
            f"{window_totals_sql('UNBOUNDED PRECEDING', 'UNBOUNDED FOLLOWING')} AS whole",
        )
        .filter("has_points")
        .selectExpr(
            *_BIN_KEYS,
            f"{boundary_marks_sql} AS (at, count, mark)",
            "false AS is_point",
        )
        .filter("count > 0")
    )


def _count_bands_by_running_totals(
    entries: DataFrame, radii: Sequence[int]
) -> DataFrame:
    """For each point, compute its bin's contribution to the ``count`` and ``mark`` of each ``band``.

    The total within a radius is added to that band and subtracted from the next. The last band uses
    the overall total as its upper bound.
    """
    bin_window = Window.partitionBy(*_BIN_KEYS).orderBy("at")
    full_frame = bin_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def prefix_totals(frame_end: int, offset: int) -> tuple[Column, Column]:
        frame = bin_window.rangeBetween(Window.unboundedPreceding, frame_end)
        is_in_bin = expr(f"stretch = {_bin_index_sql(offset)}")
        totals = F.sum("count").over(frame), bit_xor("mark").over(frame)
        return tuple(coalesce(when(is_in_bin, total), lit(0)) for total in totals)

    def diff_totals(
        low: Sequence[Column], high: Sequence[Column]
    ) -> tuple[Column, Column]:
        return (high[0] - low[0]).alias("count"), high[1].bitwiseXOR(low[1]).alias(
            "mark"
        )

    radius_totals = [
        diff_totals(prefix_totals(-r - 1, -r - 1), prefix_totals(r, r)) for r in radii
    ]
    radius_totals = [
        (lit(0), lit(0)),
        *radius_totals,
        prefix_totals(Window.unboundedFollowing, 0),
    ]
    bands = array(
        *(struct(*diff_totals(*bounds)) for bounds in pairwise(radius_totals))
    )
    return (
        entries.withColumn(
            "meet",
            F.max("is_point").over(full_frame) & ~F.min("is_point").over(full_frame),
        )
        .filter("meet")
        .withColumn("bands", when(col("is_point"), bands))
        .select("*", posexplode("bands").alias("band", "found"))
        .withColumns({"count": col("found.count"), "mark": col("found.mark")})
        .filter("count != 0 OR mark != 0")
    )
