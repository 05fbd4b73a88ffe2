"""URL allowlists and blocklists, applied with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form
an interval in sort order. These intervals are either nested or disjoint, so a sweep in key order
can track the active rules on a stack. The first sweep matches URLs to rule hosts, and the second
matches each host's path prefixes. Keys are range-partitioned and rules are a table, so neither a
large rule list nor a skewed host overloads a task. Only built-in Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    last,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    sequence,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)

from fare_ledger.llm.frames import attach_column
from fare_ledger.llm.urls import ascii_lower, extract_host, extract_path, reversed_host
from fare_ledger.operators.numbering import make_unique_column_name
from fare_ledger.workspace import Scratch, materialize

# This byte never occurs in UTF-8, so appending it gives an upper bound for all keys with a prefix.
_MAX_KEY_SUFFIX = b"\xff"
_PUSH, _LOOK, _POP = 1, 0, -1


def build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Convert rules like ``{"example.org/private/": "block"}`` to (host, path, verdict) rows."""
    columns = (
        lit(list(values)).cast("array<string>") for values in (rules, rules.values())
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(explode(map_from_arrays(*columns)).alias("rule", "verdict"))
        .select(
            substring_index("rule", "/", 1).alias("host"),
            regexp_extract("rule", "(?s)/.*", 0).alias("path"),
            "verdict",
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. Precedence goes to the longest rule, then the longest host, then
    ``block`` over ``allow``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path. A null rule path is treated as
    empty, and rules with a null host or verdict are ignored. All rows are returned, including
    duplicates, and the new columns overwrite any with the same names. Each row must fit in one
    task. Either table may be empty.
    """
    rules = rules.dropna(subset=["host", "verdict"]).select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    join_key = struct("host", "path")
    temp_col = make_unique_column_name(parsed, "winner")
    with Scratch(pages.sparkSession) as scratch:
        url_keys = scratch.store(parsed.select(join_key.alias("place")).distinct())
        best_matches = materialize(_select_winning_rules(url_keys, rules, scratch))
    best_match = col(temp_col)
    result_cols = {
        "rule": best_match["rule"],
        "verdict": coalesce(best_match["verdict"], lit(default)),
    }
    # Force a sort-merge join: URLs compress so well that Spark would broadcast an oversized table.
    return (
        attach_column(parsed, join_key, best_matches.hint("merge"), temp_col)
        .withColumns(result_cols)
        .drop(temp_col)
    )


def _select_winning_rules(
    url_keys: DataFrame, rules: DataFrame, scratch: Scratch
) -> DataFrame:
    rule_host_key = reversed_host(col("host"))
    host_matches = _match_prefixes(
        url_keys.select(reversed_host(col("place.host")), "place"),
        rules.select(rule_host_key, rule_host_key.alias("value")).distinct(),
        scratch,
    )
    rule = concat("host", "path")
    precedence = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    path_keys = host_matches.select(
        concat_ws("/", "value", "place.path").alias("key"), "place"
    )
    rule_matches = _match_prefixes(
        scratch.store(path_keys),
        rules.groupBy(concat_ws("/", rule_host_key, "path")).agg(F.max(precedence)),
        scratch,
    )
    return rule_matches.groupBy("place").agg(F.max("value").alias("winner"))


def _match_prefixes(
    probes: DataFrame, prefixes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join each (key, place) probe to every (prefix, value) row that its key starts with.

    The running sum of pushes and pops gives the stack depth, and each level holds the value most
    recently pushed at that depth. Prefixes must be distinct. Returns ``place`` and ``value``.
    """
    events = _partition_events(
        probes.toDF("key", "place"), prefixes.toDF("key", "value"), scratch
    )
    depth = F.sum("step").over(_running_window())
    depths = events.filter(col("step") != _LOOK).select(depth.alias("height"))
    levels = range(1, (depths.agg(F.max("height")).first()[0] or 1) + 1)

    def get_stack_entry(level: int) -> Column:
        is_push_at_level = (col("step") == _PUSH) & (col("height") == level)
        return last(when(is_push_at_level, col("value")), ignorenulls=True).over(
            _running_window()
        )

    return (
        events.withColumn("height", depth.cast("int"))
        .withColumn("stack", F.slice(array(*map(get_stack_entry, levels)), 1, "height"))
        .filter(col("step") == _LOOK)
        .select("place", explode("stack").alias("value"))
    )


def _partition_events(
    probes: DataFrame, prefixes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Range-partition the sweep events, re-pushing prefixes active at each partition's start."""
    key = col("key").cast("binary")
    step = col("step")
    events = scratch.store(
        prefixes.withColumn("step", explode(lit([_PUSH, _POP])))
        .unionByName(probes.withColumn("step", lit(_LOOK)), allowMissingColumns=True)
        .withColumn(
            "at", when(step == _POP, concat(key, lit(_MAX_KEY_SUFFIX))).otherwise(key)
        )
        .repartitionByRange("at", step.desc(), xxhash64("place"))
        .withColumn("lane", spark_partition_id())
    )
    replicated_pushes = (
        events.filter(step != _LOOK)
        .groupBy("key", "value")
        .agg(F.min("lane").alias("first"), F.max("lane").alias("last"))
        .filter("first < last")
        .withColumn("lane", explode(sequence(col("first") + 1, "last")))
        .select("lane", key.alias("at"), lit(_PUSH).alias("step"), "value")
    )
    return events.unionByName(replicated_pushes, allowMissingColumns=True)


def _running_window() -> WindowSpec:
    window = Window.partitionBy("lane").orderBy("at", desc("step"))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
