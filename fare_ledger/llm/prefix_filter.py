"""Prefix filtering for set similarity joins: prune candidates without pairwise comparison.

Each set's values are sorted by ascending frequency. The overlap of two sets is bounded by the number
of values remaining in either at their first common value, so similar sets must match early in both
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Pages generated from
the same template match only after their page-specific values, too late to pass the filter.

When a template's fields have low cardinality, even the rarest values are common. The same bound
holds for a pair's second common value, its third and so on, so a long posting list can be split
into much shorter lists keyed by pairs of values, and those into lists keyed by triples.

*Postings* are distinct rows of ``node``, the ``size`` of its set, and one ``value`` in it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from fare_ledger.operators.joins import lookup_join
from fare_ledger.workspace import Scratch

# Approximate cost of shuffling one set to a task, measured in pairwise comparisons.
_COST_OF_ENTRY = 16


def compute_prefixes(postings: DataFrame, min_overlap: Column) -> DataFrame:
    """Compute the prefix of each set that could share ``min_overlap`` values with another.

    Returns ``node``, ``size``, ``n_shared`` (the number of its values that occur in other sets) and
    ``prefix``: those shared values, rarest first, without the ``min_overlap - 1`` most frequent.
    Two sets with the required overlap are guaranteed to have a prefix value in common.
    """
    frequencies = postings.groupBy("value").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "value")))["value"]
    prefix_length = (col("n_shared") - min_overlap + 1).cast("int")
    return (
        _join_on_value(postings, frequencies)
        .groupBy("node", "size")
        .agg(count("*").alias("n_shared"), rarest_first.alias("shared"))
        .filter(prefix_length > 0)
        .select(
            "node",
            "size",
            "n_shared",
            F.slice("shared", 1, prefix_length).alias("prefix"),
        )
    )


def min_required_overlap(min_percent: int) -> Column:
    """Return the minimum overlap a set needs to reach ``min_percent`` Jaccard similarity."""
    return ceil(col("size") * min_percent / 100)


def build_candidate_edges(
    postings: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Build ``(node, root)`` edges that connect all similar sets, at most one per posting.

    At the first common value of two similar sets, the smaller has enough values remaining to match
    a set of its own size. For each value, the smallest set meeting that condition gives the lowest
    overlap requirement for the other sets in the posting list.
    """
    entries = scratch.store(
        compute_prefixes(postings, min_required_overlap(min_percent))
    ).select("node", "size", "n_shared", posexplode("prefix").alias("place", "value"))

    def passes_positional_filter(other_size_col: str) -> Column:
        return (
            _overlap_slack(col("n_shared") - col("place"), other_size_col, min_percent)
            >= 0
        )

    roots_by_value = (
        entries.filter(passes_positional_filter("size"))
        .groupBy("value")
        .agg(F.min("size").alias("least_size"), F.min("node").alias("root"))
    )
    candidates = _join_on_value(entries, roots_by_value).filter(
        passes_positional_filter("least_size")
    )
    return candidates.select("node", "root").filter("node != root").distinct()


def refine_posting_lists(
    members: DataFrame,
    postings: DataFrame,
    min_percent: int,
    split_threshold: int,
    scratch: Scratch,
) -> DataFrame:
    """Split posting lists, ensuring that similar sets with different ``root`` still share a list.

    ``members`` has columns ``node``, ``root``, ``group`` (the list id) and ``weight`` (the set
    size). The result has the same columns except ``root``. Lists longer than ``split_threshold``
    are split repeatedly on their members' next common value, as long as that lowers the estimated
    cost.
    """
    value_classes = scratch.store(_group_equivalent_values(postings))
    entries = members.withColumnRenamed("weight", "size").selectExpr(
        "*", "0L AS matched", "size AS rest", "0L AS least_size", "0.0D AS spare"
    )
    entries = scratch.store(
        lookup_join(entries, _estimate_list_costs(entries), ["group"], "inner")
    )
    finalized = [entries.limit(0)]
    while not entries.isEmpty():
        child_entries = scratch.store(
            _extend_entries(entries, value_classes, min_percent, scratch)
        )
        child_costs = scratch.store(
            _estimate_list_costs(child_entries, "parent", "parent_cost")
        )
        split_costs = child_costs.groupBy("parent", "parent_cost").agg(
            F.sum("cost").alias("cost")
        )
        unsplit_parents = split_costs.filter("cost >= parent_cost").select("parent")
        finalized.append(
            lookup_join(entries, unsplit_parents.toDF("group"), ["group"], "left_semi")
        )
        should_split = expr(
            f"members > {split_threshold} AND pairs > next_entries"
        ).alias("goes_on")
        accepted_lists = lookup_join(
            child_costs, unsplit_parents, ["parent"], "left_anti"
        ).select("group", "cost", should_split)
        accepted_entries = scratch.store(
            lookup_join(child_entries, accepted_lists, ["group"], "inner")
        )
        finalized.append(accepted_entries.filter("NOT goes_on OR rest < 0"))
        entries = accepted_entries.filter("goes_on AND rest >= 0")
    output_dfs = (df.selectExpr("node", "group", "size AS weight") for df in finalized)
    return reduce(DataFrame.union, output_dfs)


def _overlap_slack(overlap: Column, other_size_col: str, min_percent: int) -> Column:
    """Return how far ``overlap`` exceeds the minimum needed to match a set of the given size."""
    union_size = col("size") + col(other_size_col) - overlap
    return (100 * overlap - min_percent * union_size) / (100 + min_percent)


def _group_equivalent_values(postings: DataFrame) -> DataFrame:
    """Group values that occur in exactly the same sets into an equivalence class (``trait``).

    The shingles covering one word are a typical example. For each set and class, returns the class
    size (``width``) and the number of values from that class onward (``left``). Each set ends with
    a null sentinel class, which covers pairs that have no further value in common.
    """
    value_stats = postings.groupBy("value").agg(
        count("*").alias("count"), bit_xor(xxhash64("node")).alias("trait")
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("count"), desc("trait"))
    class_sql = "struct(trait, width, left)"
    sentinel_sql = "struct(NULL AS trait, 0L AS width, 0L AS left)"
    return (
        _join_on_value(postings, value_stats.filter("count > 1"))
        .groupBy("node", "count", "trait")
        .agg(count("*").alias("width"))
        .withColumn("left", F.sum("width").over(suffix_window))
        .selectExpr(
            "node",
            f"inline(IF(left = width, array({class_sql}, {sentinel_sql}), array({class_sql})))",
        )
    )


def _extend_entries(
    entries: DataFrame, value_classes: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Expand each entry into one child list per later value class that could be its next match.

    ``matched`` counts the values an entry shares with every member of its list, and ``rest`` counts
    the values that follow them.
    """
    overlap = col("overlap")
    extended = scratch.store(
        entries.join(value_classes, "node")
        .withColumn("overlap", col("matched") + col("left"))
        .filter(
            (col("left") <= col("rest"))
            & (overlap >= min_required_overlap(min_percent))
        )
        .filter(_overlap_slack(overlap, "least_size", min_percent) >= 0)
        .selectExpr(
            "node",
            "root",
            "size",
            "overlap",
            "group AS parent",
            "cost AS parent_cost",
            "xxhash64(group, trait) AS group",
            "matched + width AS matched",
            "IF(trait IS NULL, -1, left - width) AS rest",
        )
    )
    min_sizes = (
        extended.filter(_overlap_slack(overlap, "size", min_percent) >= 0)
        .groupBy("group")
        .agg(F.min("size").alias("least_size"))
    )
    candidates = lookup_join(extended, min_sizes, ["group"], "inner")
    slack = _overlap_slack(overlap, "least_size", min_percent)
    return candidates.withColumn("spare", slack).filter("spare >= 0")


def _estimate_list_costs(entries: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Estimate ``cost`` and a ``next_entries`` bound for each list that has ``pairs`` to compare."""
    return (
        entries.groupBy("group", *extra_group_cols, "root")
        .agg(count("*").cast("double").alias("count"), F.sum("spare").alias("spare"))
        .groupBy("group", *extra_group_cols)
        .agg(
            expr("count(*) AS roots"),
            expr("sum(count) AS members"),
            expr("(sum(count) * sum(count) - sum(count * count)) / 2 AS pairs"),
            expr("sum(spare + count) AS next_entries"),
        )
        .filter("roots > 1")
        .withColumn("cost", col("pairs") + _COST_OF_ENTRY * col("members"))
    )


def _join_on_value(postings: DataFrame, value_stats: DataFrame) -> DataFrame:
    # Force a sort-merge join. Spark would otherwise estimate the size of the postings from their
    # compressed source arrays and broadcast them.
    return lookup_join(postings, value_stats.hint("merge"), ["value"], "inner")
