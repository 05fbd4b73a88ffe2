"""Quality rules whose thresholds adapt to each language and source.

Two base rules apply to all documents: a minimum word count and a maximum share of words in repeated
phrases. Other thresholds depend on a text's origin: German has long words, code has symbols. Three
signals are therefore summarised in quantile sketches per language and source, and the quartiles are
joined back to apply Tukey fences. Unlike a percentile cutoff, a fence rejects nothing from a
homogeneous source.

Small groups give unreliable quartiles, so each language's sketch is smoothed with
pseudo-observations at evenly spaced quantiles of the corpus sketch, and each source's sketch
likewise from its language's. This prior dominates for a rare origin and matters less as it grows.

A sketch counts values in logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches merge by
adding counts, so they cover all documents and do not depend on partitioning.
This module uses only built-in Spark functions, and texts are read once.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    map_from_entries,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fare_ledger.llm.frames import attach_column, let, row_key, exclude_keys
from fare_ledger.workspace import materialize

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_PHRASE_WORDS = 5
_BUCKET_RATIO = 1.02
_MIN_SIGNAL_VALUE = 1e-4


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. ``least_spread`` is the floor applied to its interquartile range."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    may_be_too_low: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and Tukey fence settings.

    Each fence lies ``reach`` interquartile ranges beyond its quartile. ``stand_ins`` is the weight,
    in documents, given to the parent sketch when smoothing a group's sketch.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    reach: float = 3.0
    stand_ins: int = 30
    signals: tuple[Signal, ...] = (
        Signal("symbol_share", "n_symbols", "word_chars", 0.02),
        Signal("repeated_line_share", "dup_line_bytes", "line_bytes", 0.07),
        Signal("word_length", "word_chars", "n_words", 0.5, may_be_too_low=True),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for every row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``reason``: the
    first rule or signal that rejects the row, or null. A null or empty text has no words and fails
    the base rules. A null language or source forms its own group. Rows with a null or duplicate id
    are evaluated and counted individually. Each text must fit in one task. Other columns are
    ignored, and empty input returns no rows.
    """
    return _compute_verdicts(docs, rules).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "reason"
    )


def remove_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    return exclude_keys(
        docs, _key(), _compute_verdicts(docs, rules).filter("NOT kept").select("key")
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the text's :data:`COUNT_COLUMNS`, ``line_bytes`` and ``dup_line_bytes``.

    Words are separated by ASCII whitespace, and blank lines are ignored. A word counts as repeated
    if it is part of a five-word phrase that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))

    def count_bytes(lines: Column) -> Column:
        return octet_length(concat_ws("", lines))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "line_bytes": count_bytes(lines),
            "dup_line_bytes": count_bytes(lines) - count_bytes(array_distinct(lines)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def sketch_signals(
    doc_counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build sketches from :func:`text_counts` columns: a ``count`` per lang, source, signal and bucket.

    Sketches are mergeable: the union of several results is a sketch of all their documents.
    """
    values = {"n_words": col("n_words")} | {s.name: s.value() for s in rules.signals}
    buckets = (
        struct(
            lit(name).alias("signal"),
            ceil(log(_BUCKET_RATIO, greatest(value, lit(_MIN_SIGNAL_VALUE)))).alias(
                "bucket"
            ),
        )
        for name, value in values.items()
    )
    bucketed = doc_counts.select("lang", "source", inline(array(*buckets)))
    return bucketed.groupBy("lang", "source", "signal", "bucket").count()


def quartiles_by_origin(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a map from signal to smoothed ``quartiles`` for each ``origin`` (language and source)."""
    sketches = materialize(sketches)
    smoothed = _with_cumulative_counts(sketches, [])
    for parent_cols, group_cols in pairwise([[], ["lang"], ["lang", "source"]]):
        groups = sketches.select(*group_cols, "signal").distinct()
        parent_quantiles = _quantile_buckets(smoothed, rules.stand_ins)
        pseudo_counts = attach_column(
            groups, struct(*parent_cols, "signal"), parent_quantiles, "buckets"
        ).select(
            *group_cols,
            "signal",
            explode("buckets").alias("bucket"),
            lit(1).alias("count"),
        )
        smoothed = _with_cumulative_counts(
            sketches.select(*pseudo_counts.columns).union(pseudo_counts), group_cols
        )
    quartile_exprs = (
        F.pow(
            _BUCKET_RATIO, expr(f"min(IF(4 * up_to >= {n} * total, bucket, NULL))")
        ).alias(name)
        for n, name in enumerate(("lower", "median", "upper"), start=1)
    )
    by_signal = map_from_entries(collect_list(struct("sketch.signal", "values")))
    return (
        smoothed.groupBy("sketch")
        .agg(struct(*quartile_exprs).alias("values"))
        .groupBy(struct("sketch.lang", "sketch.source").alias("origin"))
        .agg(by_signal.alias("quartiles"))
    )


def _key() -> Column:
    return row_key("text", "lang", "source")


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    doc_counts = materialize(
        docs.select(
            _key().alias("key"), "lang", "source", text_counts(col("text")).alias("of")
        )
    ).select("key", "lang", "source", "of.*")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_reason = when(col("n_words") < rules.min_words, "short").when(
        is_repetitive, "repetitive"
    )
    sketches = sketch_signals(doc_counts.filter(base_reason.isNull()), rules)
    quartiles = materialize(quartiles_by_origin(sketches, rules))
    reason = coalesce(
        base_reason,
        *(
            when(_is_outlier(signal, rules.reach), signal.name)
            for signal in rules.signals
        ),
    )
    return attach_column(
        doc_counts, struct("lang", "source"), quartiles, "quartiles"
    ).withColumns(
        {
            "base_failed": base_reason.isNotNull(),
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _with_cumulative_counts(
    bucket_counts: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Build a ``sketch`` per group and signal, with its ``total`` and cumulative counts (``up_to``)."""
    sketch_window = Window.partitionBy("sketch")
    return (
        bucket_counts.groupBy(struct(*group_cols, "signal").alias("sketch"), "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(sketch_window))
        .withColumn("up_to", F.sum("count").over(sketch_window.orderBy("bucket")))
    )


def _quantile_buckets(cumulative_counts: DataFrame, num_quantiles: int) -> DataFrame:
    """Return each sketch's ``buckets`` at the midpoints of ``num_quantiles`` equal-frequency bins."""

    def count_midpoints(count_sql: str) -> Column:
        return expr(
            f"int((2 * {num_quantiles} * ({count_sql}) + total) DIV (2 * total))"
        )

    repeated_buckets = array_repeat(
        "bucket", count_midpoints("up_to") - count_midpoints("up_to - count")
    )
    return cumulative_counts.groupBy("sketch").agg(
        flatten(collect_list(repeated_buckets)).alias("buckets")
    )


def _is_outlier(signal: Signal, iqr_multiplier: float) -> Column:
    """Check whether a signal falls outside its Tukey fences.

    The fences widen for texts below the median word count, whose ratios have higher variance.
    """
    quartiles = col("quartiles")[signal.name]
    median_words = col("quartiles")["n_words"]["median"]
    iqr = greatest(quartiles["upper"] - quartiles["lower"], lit(signal.least_spread))
    margin = (
        iqr_multiplier
        * iqr
        * sqrt(greatest(try_divide(median_words, "n_words"), lit(1.0)))
    )
    is_too_high = signal.value() > quartiles["upper"] + margin
    return (
        is_too_high | (signal.value() < quartiles["lower"] - margin)
        if signal.may_be_too_low
        else is_too_high
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated phrases.

    A cheap hash check rules out most texts; phrases with matching hashes are then compared as text.
    """
    num_phrases = size(words) - (_PHRASE_WORDS - 1)
    starts = sequence(lit(1), num_phrases)

    def phrase_at(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start, _PHRASE_WORDS))

    def count_covered_words(hashes: Column) -> Column:
        candidate_starts = _find_duplicate_starts(
            starts, lambda start: element_at(hashes, start)
        )
        duplicate_starts = _find_duplicate_starts(candidate_starts, phrase_at)
        covered = transform(
            duplicate_starts, lambda start: sequence(start, start + _PHRASE_WORDS - 1)
        )
        all_distinct = size(array_distinct(hashes)) == num_phrases
        return when(all_distinct, 0).otherwise(size(array_distinct(flatten(covered))))

    all_hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _PHRASE_WORDS))
    )
    return when(num_phrases > 1, let(all_hashes, count_covered_words)).otherwise(0)


def _find_duplicate_starts(
    starts: Column, value_at: Callable[[Column], Column]
) -> Column:
    """Find start positions with duplicate values by sorting and comparing adjacent entries."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_entries, index + offset)["value"] for offset in (-1, 1)
            )
            return entry["value"].isin(*neighbours)

        return F.filter(sorted_entries, is_duplicate)["start"]

    def entry_at(start: Column) -> Column:
        return struct(value_at(start).alias("value"), start.alias("start"))

    return let(sort_array(transform(starts, entry_at)), filter_duplicates)
