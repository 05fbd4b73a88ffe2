"""Count each operation's candidate ledger rows by agreement pattern, without enumerating pairs.

A *pattern* is a bitmask of the :data:`COMPARISON_COLUMNS` on which an operation and a row agree. A
*block* is a pattern together with its values, and the rows in a block are counted by time distance.
That counts the rows agreeing on at least a pattern; inclusion-exclusion then gives exact-pattern
counts. The cost per operation is therefore independent of the volume of its card or carrier.

A row is a candidate if it shares the id, or the counterparty plus either the card or the wallet. A
row with no matching operation is *available*, and only needs to share one of these four. Available
rows with the same counterparty get two more comparisons: whether the card is a *lookalike* that
differs in one digit, and whether the id is near. Only near-id candidates are enumerated as pairs.

*Probes* are the operations to compare, identified by ``probe``. ``matched`` flags the training
probes, whose keys were deliberately corrupted. For these, rows matched only by corrupted operations
also count as available.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fare_ledger.functions.times import MICROS_PER_SECOND, epoch_micros
from fare_ledger.operators.distances import (
    SubsetSpec,
    tally_aggregates,
    distance_band,
    tally_by_distance,
)
from fare_ledger.operators.joins import any_of, lookup_join, prefilter_by_keys
from fare_ledger.operators.matching import MATCH_KEYS
from fare_ledger.workspace import materialize

ID, CARD, WALLET, COUNTERPARTY, TERMS, LOOKALIKE, TAKEN = (1 << bit for bit in range(7))
COMPARISON_COLUMNS = {
    ID: "base_id",
    CARD: "card_digits",
    WALLET: "wallet",
    COUNTERPARTY: "counterparty",
    TERMS: "terms",
}
# An exact time match, then thresholds from eight seconds to three days.
TIME_BAND_THRESHOLDS = [0, *(8**power * MICROS_PER_SECOND for power in range(1, 7))]
ID_BAND_THRESHOLDS = [10, 100]

_CARD_DIGITS = 10
_AGREEMENT_PATTERNS = [pattern for pattern in range(2 * TERMS) if pattern & ~TERMS]
_STRONG_PATTERNS = [
    p
    for p in _AGREEMENT_PATTERNS
    if p & ID or (p & COUNTERPARTY and p & (CARD | WALLET))
]
# A lookup kind is a pattern plus a scope: available rows, available lookalike rows, or all rows.
_NUM_KINDS = TAKEN + LOOKALIKE
# Candidate pools within a block: all rows, rows available for training, rows available for linking.
_POOLS = _ALL, _LEARNING, _LINKING = TAKEN, 2 * TAKEN, 4 * TAKEN
_BLOCKING_BITS = [ID, CARD, WALLET, COUNTERPARTY]
_SECONDARY_COLUMNS = {
    bit: name for bit, name in COMPARISON_COLUMNS.items() if bit != ID
}
_SAME_CARD_AND_CARRIER = CARD | COUNTERPARTY
_IS_LINKABLE = "matches = spoiled_matches"
_CLASS_COLUMNS = ["probe", "pattern", "time_band", "id_band"]
# Replaces null timestamps: this far in the future for probes, this far in the past for rows.
_MISSING_TIME_SENTINEL = 2**61


def count_candidates_by_class(probes: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Return the candidate ``count`` per ``probe``, ``pattern``, ``time_band`` and ``id_band``.

    ``mark`` identifies the row when a class has exactly one. ``label`` is 1 for the class that
    contains the probe's ``truth``. ``ledger_rows`` must be materialized, with a unique ``mark``
    and the ``matches`` and ``spoiled_matches`` counts.
    """
    probes = materialize(_normalize_for_comparison(probes, _MISSING_TIME_SENTINEL))
    ledger_rows = _normalize_for_comparison(ledger_rows, -_MISSING_TIME_SENTINEL)
    available_rows = materialize(ledger_rows.filter(_IS_LINKABLE))
    near_id_pairs = _find_near_id_pairs(probes, available_rows)
    true_rows = ledger_rows.select(
        struct(*MATCH_KEYS).alias("truth"), struct("*").alias("row")
    )
    true_rows = prefilter_by_keys(true_rows, probes, ["truth"])
    partial_results = [
        _count_blocked_candidates(
            probes, _explode_card_variants(probes, available_rows), ledger_rows
        ),
        _classify_pairs(near_id_pairs).selectExpr(
            *_CLASS_COLUMNS[:-1],
            "stack(2, id_band, 1L, NULL, -1L) AS (id_band, count)",
            "row.mark",
        ),
        _classify_pairs(probes.join(true_rows, "truth")).selectExpr(
            *_CLASS_COLUMNS, "1 AS label"
        ),
    ]
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_results
        )
        .groupBy(*_CLASS_COLUMNS)
        .agg(*tally_aggregates(), zeroifnull(F.max("label")).alias("label"))
        .filter("count > 0")
    )


def _normalize_for_comparison(df: DataFrame, default_micros: int) -> DataFrame:
    """Add comparison columns. Cards are compared as integers to ignore padding and leading zeros."""
    return df.withColumns(
        {
            "card_digits": regexp_replace("card_num", r"\D", "").try_cast("bigint"),
            "terms": when(
                isnotnull("credit_value"), xxhash64("credit_value", "tran_type")
            ),
            "at": coalesce(epoch_micros(col("value_date")), lit(default_micros)),
        }
    )


def _has_any_bit(column: str, mask: int) -> Column:
    return col(column).bitwiseAND(mask) != 0


def _explode_blocking_keys(df: DataFrame, role: str, kept: str) -> DataFrame:
    """Emit one row per non-null blocking column, with the hash of its value as ``key``.

    All blocks that start with this value share one shuffled row, which carries only their remaining
    values. Its ``role`` is a bitmask of the blocking column, the pools and the lookalike flag.
    """
    blocking_bit = col("first")
    blocking_values = [
        when(blocking_bit == bit, col(COMPARISON_COLUMNS[bit]))
        for bit in _BLOCKING_BITS
    ]
    return (
        df.withColumn("first", explode(lit(_BLOCKING_BITS)))
        .filter(any_of(map(isnotnull, blocking_values)))
        .select(
            xxhash64(blocking_bit, *blocking_values).alias("key"),
            (blocking_bit + expr(role)).alias("role"),
            *(
                when(blocking_bit < bit, col(name)).alias(name)
                for bit, name in _SECONDARY_COLUMNS.items()
            ),
            "at",
            kept,
        )
    )


def _get_kinds_for_role(role: int) -> list[int]:
    """Return the lookup kinds (a pattern plus one pool bit) that apply to a row with this role."""
    patterns = [
        pattern
        for pattern in _AGREEMENT_PATTERNS
        if pattern & -pattern == role % LOOKALIKE
    ]
    if role & LOOKALIKE:
        patterns = [
            p + LOOKALIKE
            for p in patterns
            if p & _SAME_CARD_AND_CARRIER == _SAME_CARD_AND_CARRIER
        ]
    pools = [pool for pool in _POOLS if role & pool]
    return [
        p + pool
        for p in patterns
        for pool in pools
        if pool != _ALL or p in _STRONG_PATTERNS
    ]


def _build_blocking_subsets() -> SubsetSpec:
    """Define the block pools under one blocking key and the exact patterns they contribute to."""

    def to_array_literal(lists: Iterable[list[int]]) -> Column:
        return from_json(lit(json.dumps(list(lists))), "array<array<int>>")

    required_by_column = {
        name: _has_any_bit("kind", bit) & ~_has_any_bit("role", bit)
        for bit, name in _SECONDARY_COLUMNS.items()
    }
    has_missing_value = any_of(
        required & isnull(name) for name, required in required_by_column.items()
    )
    values = (
        when(required, col(name)) for name, required in required_by_column.items()
    )
    signed_patterns = (
        [sign * pattern for pattern, sign in _get_inclusion_exclusion_terms(kind)]
        for kind in range(_NUM_KINDS)
    )
    return SubsetSpec(
        kinds=to_array_literal(map(_get_kinds_for_role, range(2 * _LINKING)))[
            col("role")
        ],
        name=when(
            ~has_missing_value, xxhash64(col("kind").bitwiseAND(~LOOKALIKE), *values)
        ),
        shares=to_array_literal(signed_patterns)[col("kind") % _LEARNING],
        per=["probe"],
    )


def _count_blocked_candidates(
    probes: DataFrame, card_variants: DataFrame, ledger_rows: DataFrame
) -> DataFrame:
    """Count candidates per class, ignoring id distance.

    ``card_variants`` holds the probes with their cards replaced by lookalikes.
    """
    probe_pool_sql = f"IF(matched, {_LEARNING}, {_LINKING})"
    probe_keys = _explode_blocking_keys(probes, f"{probe_pool_sql} + {_ALL}", "probe")
    variant_keys = _explode_blocking_keys(
        card_variants, f"{probe_pool_sql} + {LOOKALIKE}", "probe"
    )
    lookups = materialize(
        probe_keys.union(variant_keys.filter(_has_any_bit("role", ID | CARD)))
    )
    row_pools_sql = (
        f"{_ALL} + IF({_IS_LINKABLE}, {_LEARNING}, 0) + IF(matches = 0, {_LINKING}, 0)"
    )
    candidates = _explode_blocking_keys(ledger_rows, row_pools_sql, "mark")
    candidates = candidates.filter(
        ~_has_any_bit("role", COUNTERPARTY) | _has_any_bit("role", _LEARNING)
    )
    candidates = prefilter_by_keys(candidates, lookups, ["key"])
    tallies = materialize(
        tally_by_distance(
            lookups, candidates, TIME_BAND_THRESHOLDS, _build_blocking_subsets()
        )
    )
    return tallies.selectExpr(
        "probe", "label AS pattern", "inline(tallies) AS (time_band, count, mark)"
    )


def _get_inclusion_exclusion_terms(kind: int) -> Iterator[tuple[int, int]]:
    """Yield each exact pattern that a lookup's count is added to (1) or subtracted from (-1)."""
    lookup_pattern = kind & ~(LOOKALIKE | TAKEN)
    for pattern in (
        pattern
        for pattern in _AGREEMENT_PATTERNS
        if pattern & lookup_pattern == pattern
    ):
        sign = (-1) ** (lookup_pattern ^ pattern).bit_count()
        if kind & LOOKALIKE:
            if pattern & _SAME_CARD_AND_CARRIER == _SAME_CARD_AND_CARRIER:
                yield pattern - CARD + LOOKALIKE, sign
                yield pattern - CARD, -sign
            continue
        if not kind & TAKEN:
            yield pattern, sign
        if pattern in _STRONG_PATTERNS:
            yield pattern + TAKEN, sign if kind & TAKEN else -sign


def _single_digit_deletions(card: str) -> Column:
    number = col(card)
    return array(
        *(number - number % 10 ** (n + 1) + number % 10**n for n in range(_CARD_DIGITS))
    )


def _explode_card_variants(probes: DataFrame, available_rows: DataFrame) -> DataFrame:
    """Emit one row per probe and lookalike card (at most 90), replacing ``card_digits``."""
    card_keys = ["counterparty", "card_digits"]
    probe_cards, ledger_cards = (
        df.select(*card_keys)
        .distinct()
        .select("*", posexplode(_single_digit_deletions("card_digits")))
        for df in (probes, available_rows)
    )
    lookalikes = (
        probe_cards.hint("merge")
        .join(
            ledger_cards.withColumnRenamed("card_digits", "other"),
            ["counterparty", "pos", "col"],
        )
        .filter("other != card_digits")
        .groupBy(*card_keys)
        .agg(collect_list("other").alias("others"))
    )
    return lookup_join(probes, lookalikes, card_keys, "inner").withColumn(
        "card_digits", explode("others")
    )


def _find_near_id_pairs(probes: DataFrame, available_rows: DataFrame) -> DataFrame:
    id_bucket = expr(f"base_id DIV {ID_BAND_THRESHOLDS[-1]}")
    bucketed_rows = available_rows.select(
        "counterparty", id_bucket.alias("cell"), struct("*").alias("row")
    )
    exploded_probes = probes.withColumn(
        "cell", explode(array(id_bucket - 1, id_bucket, id_bucket + 1))
    )
    pairs = exploded_probes.join(bucketed_rows.hint("merge"), ["counterparty", "cell"])
    return pairs.filter(isnotnull(_id_band()))


def _is_already_matched() -> Column:
    return expr("row.matches > IF(matched, row.spoiled_matches, 0)")


def _is_available_at_counterparty() -> Column:
    return ~_is_already_matched() & (col("counterparty") == col("row.counterparty"))


def _id_band() -> Column:
    id_distance = F.abs(col("base_id").cast("decimal(20)") - col("row.base_id"))
    return when(
        _is_available_at_counterparty()
        & id_distance.between(1, ID_BAND_THRESHOLDS[-1]),
        distance_band(id_distance, ID_BAND_THRESHOLDS),
    )


def _classify_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``pattern``, ``time_band`` and ``id_band`` to each pair of a probe and a ``row``."""
    probe_deletions, row_deletions = map(
        _single_digit_deletions, ("card_digits", "row.card_digits")
    )
    within_one_digit = array_contains(
        zip_with(probe_deletions, row_deletions, lambda left, right: left == right),
        True,
    )
    conditions = {
        bit: col(column) == col(f"row.{column}")
        for bit, column in COMPARISON_COLUMNS.items()
    }
    conditions |= {
        LOOKALIKE: _is_available_at_counterparty()
        & within_one_digit
        & ~conditions[CARD],
        TAKEN: _is_already_matched(),
    }
    return pairs.withColumns(
        {
            "pattern": sum(
                when(condition, bit).otherwise(0)
                for bit, condition in conditions.items()
            ),
            "time_band": distance_band(
                F.abs(col("at") - col("row.at")), TIME_BAND_THRESHOLDS
            ),
            "id_band": _id_band(),
        }
    )
